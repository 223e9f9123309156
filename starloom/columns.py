"""Names of the metadata columns added by each layer."""

# Bronze: row lineage, and the fields that did not match the frozen schema.
LINE_ID = "line_id"
SOURCE_FILE = "source_file"
LANDED_AT = "landed_at"
LOAD_RUN = "load_run"
RESCUED_DATA = "rescued_data"

# Silver: the ingestion timestamp that gold loads use as their watermark.
INGESTED_AT_SILVER = "ingested_at_silver"

# Silver tables also store the timestamp as an integer to enable file skipping.
INGESTED_MICROS = "ingested_micros"

# Rejected rows: the rules they failed, and the ingestion timestamp they would have received.
FAILED_RULES = "failed_rules"
REJECTED_AT = "rejected_at"

# Gold dimensions: the timestamps of the runs that inserted and last updated a member.
CREATED_AT = "created_at"
UPDATED_AT = "updated_at"

# Sort key for bronze rows: the latest row has the highest values.
ARRIVAL_ORDER = (LANDED_AT, LINE_ID)

# Kept in silver for lineage and ordering, but excluded from dimension attributes.
LINEAGE_COLUMNS = (LINE_ID, LANDED_AT, LOAD_RUN, INGESTED_MICROS)

# Kept in bronze only.
BRONZE_ONLY_COLUMNS = (SOURCE_FILE, RESCUED_DATA)
