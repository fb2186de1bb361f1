"""Column names, keys and constants shared by all jobs."""

# Default providers, listed in the arrival order assigned to their rows.
PROVIDERS = ("vexlo", "morqa", "dunik")

# Maps the six columns of a candidate row to their headers in replies and files.
HEADERS = {
    "id": "ID",
    "category": "Category",
    "ac": "A/C",
    "parameter": "Parameter",
    "value": "Research Output / Data",
    "source": "Source",
}
CELL_COLUMNS = tuple(HEADERS)

# Columns retained after a row's id has been resolved to an attribute.
CONTENT_COLUMNS = CELL_COLUMNS[1:]

# Identifies a delivery: one provider's rows for one company in one run.
DELIVERY_KEYS = ("run_id", "company_name", "provider")

# Identifies one attribute within a delivery.
SLOT_KEYS = (*DELIVERY_KEYS, "sr_no")

NOT_FOUND = "Not Found"

# Non-attribute columns of the flat sheet: metadata, followed by optional metrics.
SHEET_KEYS = ("row_no", "company_id", "exported_at")
OPTIONAL_COLUMNS = (
    "sales_marketing_spend_pct",
    "operating_margin_pct",
    "net_margin_pct",
    "ebitda_margin_pct",
    "customer_payback_period",
)

# Columns required in every sheet. They come first when a sheet is written.
CORE_COLUMNS = (
    "name",
    "short_name",
    "category",
    "incorporation_year",
    "overview_text",
    "website_url",
)
