"""Tabs delivered as displayed text: comma-separated exports, cut into rows and cells by Spark.

A cell that starts with a quote runs to the closing quote, over commas and line
breaks, with quotes inside doubled. Quotes elsewhere are ordinary characters, and
so is what follows a closing quote up to the next comma. LF, CR LF and a lone CR
end a row. No character is ever skipped: a quote that is never closed takes the rest of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"[^,\r\n]*+|\z)'
CELL = rf"(?:{QUOTED}|[^,\r\n]*+)"
ROW = rf"{CELL}(?:,{CELL})*+(?:\r\n|\r|\n|\z)"
# A quoted cell's text between its quotes, and what follows them.
PARTS = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?'


def export_rows(content: Column) -> Column:
    """The rows of an export as text, each with its line break."""
    rows = F.regexp_extract_all(F.regexp_replace(content, "^\ufeff", ""), F.lit(ROW), F.lit(0))
    return F.filter(rows, lambda row: F.length(row) > 0)


def row_cells(row: Column) -> Column:
    """The cells of a row, without their quotes; an empty row has none."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), row), F.lit(rf",({CELL})"), F.lit(1))
    plain = F.transform(cells, lambda c: F.when(c.startswith('"'), F.concat(
        F.replace(F.regexp_extract(c, PARTS, 1), F.lit('""'), F.lit('"')), F.regexp_extract(c, PARTS, 2))).otherwise(c))
    return F.when(row.rlike(r"\A[\r\n]"), F.array().cast("array<string>")).otherwise(plain)


def text_grid(exports: DataFrame) -> DataFrame:
    """(file_id, modified_time, tab_title, row_number, values) of every row of each export; repeated deliveries count once."""
    once = exports.select("file_id", "modified_time", "tab_title", "content").dropDuplicates(["file_id", "modified_time", "tab_title"])
    rows = once.select("file_id", "modified_time", "tab_title", F.posexplode(export_rows(F.col("content"))).alias("at", "row"))
    return rows.select("file_id", "modified_time", "tab_title", (F.col("at") + 1).cast("long").alias("row_number"),
                       row_cells(F.col("row")).alias("values"))
