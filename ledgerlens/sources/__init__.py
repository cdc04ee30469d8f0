"""Sources: the billing export table, its side tables and raw export files."""

from ledgerlens.sources.billing import (
    BILLING_DDL,
    REPORT_FIELDS,
    load_billing,
    load_billing_from,
    missing_fields,
    read_table,
    require_fields,
    table_path,
)

__all__ = [
    "BILLING_DDL",
    "REPORT_FIELDS",
    "load_billing",
    "load_billing_from",
    "missing_fields",
    "read_table",
    "require_fields",
    "table_path",
]
