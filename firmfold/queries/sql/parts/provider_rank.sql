-- The place of a provider in arrival order.
coalesce(list_position(['vexlo', 'morqa', 'dunik'], <it>), 4)
