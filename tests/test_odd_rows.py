"""The jobs on tables with nulls, repeated rows, repeated keys and differing copies."""

import pytest

from filing_analytics.plans import classification, search_index, tables

from conftest import as_bag, duck


# Per-table jobs: one row per table id, and equal to the SQL for every table
# whose stored copies agree (any copy may be kept when they differ).
PER_TABLE = [
    (tables.build_table_summaries, tables.TABLE_SUMMARIES_SQL),
    (tables.flatten_table_tokens, tables.TOKEN_BAGS_SQL),
    (tables.derive_table_keys, tables.DERIVE_TABLE_KEYS_SQL),
    (search_index.sanitize_index_fields, search_index.SANITIZE_SQL),
    (classification.residual_terms, classification.RESIDUAL_TERMS_SQL),
]


@pytest.mark.parametrize("job,sql", PER_TABLE, ids=[j.__name__ for j, _ in PER_TABLE])
def test_per_table_on_odd_rows(spark, odd_dir, job, sql):
    df = job(spark, odd_dir)
    rows = [r.asDict() for r in df.collect()]
    ids = [r["table_id"] for r in rows]
    assert len(ids) == len(set(ids))
    want = duck(odd_dir, sql)
    copies = {}
    for r in want:
        copies.setdefault(r["table_id"], []).append(r)
    stable = {k for k, v in copies.items() if len(v) == 1}
    assert set(ids) == set(copies)
    cols = df.columns
    assert as_bag([r for r in rows if r["table_id"] in stable], cols) == \
        as_bag([r for r in want if r["table_id"] in stable], cols)
