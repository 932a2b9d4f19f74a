"""Every exact query against its reference SQL run on DuckDB.

Runs on the smallest generated tables and on the small copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

import oracle
from datasets import data_folder
from ratecast.plans import on_tables as R
from ratecast.plans.reference_sql import REFERENCE_SQL
from ratecast.streaming import on_tables as ST

# Queries whose reference SQL needs the batch-cutting helpers of another
# package are checked elsewhere.
SKIP = {"upsert_business_profiles"}
NAMES = sorted(n for n in REFERENCE_SQL if n not in SKIP)


# Names that run the same function as another registered name.
ALIASES = {"scoring_matrix": "scoring_matrix_drop"}


def runner(name):
    name = ALIASES.get(name, name)
    return getattr(R, name, None) or getattr(ST, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, name):
    path = data_folder(folder)
    df = runner(name)(spark, path)
    con = oracle.duck_connection(path)
    msg = oracle.same_rows(oracle.rows_of_spark(df),
                           oracle.rows_of_duck(con, REFERENCE_SQL[name], df.columns))
    assert msg is None, msg
