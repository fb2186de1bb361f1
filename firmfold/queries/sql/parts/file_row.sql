-- A row under the names that files use, with the given id.
struct_pack("ID" := coalesce(<it>, ''), "Category" := coalesce(category, ''), "A/C" := coalesce(ac, ''),
    "Parameter" := coalesce(parameter, ''), "Research Output / Data" := coalesce(value, ''), "Source" := coalesce(source, ''))
