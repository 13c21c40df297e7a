"""Reading raw and stored tables, and writing tables back."""

from lapsewise.sources.sheets import (
    read_invoice_sheets, read_late_lines, read_sheet, rename_columns, union_periods,
)
from lapsewise.sources.tables import (
    append_table, export_csv, read_table, replace_table,
)
from lapsewise.sources.workbooks import read_workbooks

__all__ = [
    "read_late_lines", "read_sheet", "rename_columns",
    "union_periods", "append_table", "export_csv", "read_table",
    "replace_table", "read_workbooks",
]
