"""Every named query with a DuckDB statement beside it agrees with that statement.

A report function ``name`` in a plans module is paired with the module's
``NAME_SQL`` constant.  Both run over the same Parquet tables: the smallest
scale and the odd copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from adtally.plans import ad_reports, book_index, count_reports, output_reports, timeline_reports, topic_reports, word_reports

from helpers import canon, duck_for

MODULES = [ad_reports, word_reports, topic_reports, count_reports, output_reports,
           timeline_reports, book_index]


def paired_queries():
    pairs = []
    for mod in MODULES:
        for name, obj in vars(mod).items():
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if callable(obj) and isinstance(sql, str) and obj.__module__ == mod.__name__:
                pairs.append(pytest.param(obj, sql, id=name))
    return pairs


PAIRS = paired_queries()


def test_pairs_found():
    assert len(PAIRS) >= 45


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, duck_for(d)


@pytest.mark.parametrize("query,sql", PAIRS)
def test_query_matches_sql(spark, dataset, query, sql):
    data_dir, con = dataset
    df = query(spark, data_dir)
    got = df.collect()
    want = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in want.columns]
    assert canon(got) == canon(want.fetchall())
