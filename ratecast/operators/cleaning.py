"""Sorting input rows into clean tables and a quarantine.

The rating jobs refuse a table with a single bad row.  ``clean_inputs`` takes such
rows out, with every reason beside them, so that the rest can be used at once and
the bad ones mended at their source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions import columns as C
from ratecast.operators.similar import kept
from ratecast.operators.validation import row_problems
from ratecast.sources.sinks import write_table
from ratecast.sources.tables import table_path

# Tables whose exports repeat a header row.
WITH_HEADERS = ("ratings", "pairs")


def clean_inputs(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the clean and the quarantined rows of raw tables; one summary row per table.

    Clean rows go to ``out/clean``, a folder the rating jobs can read.  Quarantined
    rows go to ``out/quarantine/<table>``, unchanged, with the columns table_name and
    problems.  Header rows go to neither.  Rows are judged once and counted each time
    they occur, and a rerun replaces both outputs.  Summary: table_name, rows_in,
    header_rows, quarantined_rows, clean_rows.
    """
    summary = None
    for name, raw in tables.items():
        header = C.is_header_row("user_id", "business_id", "stars") if name in WITH_HEADERS else F.lit(False)
        judged = kept(raw.select(F.struct("*").alias("row"), header.alias("header"), row_problems(name).alias("problems")))
        bad = ~F.col("header") & (F.size("problems") > 0)
        clean = ~F.col("header") & (F.size("problems") == 0)
        write_table(judged.filter(clean).select("row.*"), table_path(f"{out}/clean", name))
        write_table(judged.filter(bad).select(F.lit(name).alias("table_name"), "problems", "row.*"), f"{out}/quarantine/{name}")
        counts = judged.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if("header").alias("header_rows"),
                            F.count_if(bad).alias("quarantined_rows"), F.count_if(clean).alias("clean_rows"))
        counts = counts.select(F.lit(name).alias("table_name"), "*")
        summary = counts if summary is None else summary.unionByName(counts)
    return summary
