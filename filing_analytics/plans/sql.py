"""Pieces shared by the DuckDB SQL texts that state what the jobs return.

The texts are DuckDB SQL over the input tables registered as views under
their table names; the tests run them next to the Spark jobs and compare.
"""

from __future__ import annotations


def java_hash_sql(expr: str) -> str:
    """DuckDB text of the signed 32-bit Java string hash of ``expr``.

    Folds code points; a code point above U+FFFF contributes its two UTF-16
    surrogate units.
    """
    folded = (
        f"list_reduce(list_transform(regexp_extract_all({expr}, '(?s).'), lambda c: unicode(c)), "
        "lambda h, u: CASE WHEN u < 65536 THEN (h * 31 + u) % 4294967296 "
        "ELSE (h * 961 + (55296 + ((u - 65536) >> 10)) * 31 + (56320 + ((u - 65536) & 1023))) % 4294967296 END, "
        "0::BIGINT)"
    )
    return f"(CASE WHEN ({folded}) >= 2147483648 THEN ({folded}) - 4294967296 ELSE ({folded}) END)"


def file_key_sql(expr: str) -> str:
    """DuckDB text of the filing key: the part before the first ``_``; null without ``_``."""
    return f"(CASE WHEN strpos({expr}, '_') > 0 THEN split_part({expr}, '_', 1) END)"


# Token bags of flatten_table_labels: title and cell texts, noise deleted,
# split on commas and white space, digits/dots/percent removed except in the
# forecast years.
LABEL_BAGS_SQL = r"""
SELECT DISTINCT trim(_id) AS table_id,
  list_filter(
    list_transform(
      list_filter(regexp_split_to_array(
        regexp_replace(concat_ws(' ', title, array_to_string(list_filter([c.text FOR c IN coalesce(data, [])], lambda t: t IS NOT NULL), ' ')),
                       '["\[\]{}>—【】★]', '', 'g'),
        '[,，\s]+'), lambda t: t <> ''),
      lambda t: CASE WHEN t IN ('2012E','2013E','2014E','2015E','2016E') THEN t
                     ELSE regexp_replace(t, '[0-9.%]', '', 'g') END),
    lambda t: t <> '') AS tokens
FROM table_docs
"""

# filter_token_bags over the label bags.
FILTERED_BAGS_SQL = f"""
SELECT table_id, tokens, len(tokens) AS n FROM (
  SELECT table_id,
         list_filter(list_transform(tokens, lambda t: regexp_replace(t, '[->]', '', 'g')),
                     lambda t: length(t) >= 2) AS tokens
  FROM ({LABEL_BAGS_SQL}) lb)
"""


def ordered_distinct_sql(expr: str) -> str:
    """DuckDB text of the distinct elements of a list in first-seen order."""
    return f"list_filter({expr}, lambda x, i: list_position({expr}, x) = i)"


def iso_epoch_sql(expr: str) -> str:
    """DuckDB text of whole epoch seconds of ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text; null otherwise."""
    return (f"(CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z') "
            f"THEN CAST(floor(epoch(try_strptime({expr}, '%Y-%m-%dT%H:%M:%S.%gZ'))) AS BIGINT) END)")


# One filing per trimmed key: latest time first (null lowest), then larger src_id.
LATEST_FILING_SQL = f"""
SELECT file_id, stock_name, stock_code FROM (
  SELECT trim("_id"."$oid") AS file_id, src_id, stock_name, stock_code,
         {iso_epoch_sql('"time"."$date"')} AS t
  FROM filing_docs)
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY coalesce(t, -4611686018427387904) DESC,
        coalesce(src_id, '') DESC, coalesce(stock_name, '') DESC, coalesce(stock_code, '') DESC) = 1
"""

VOCABULARIES = ("balance_sheet", "income_statement", "cash_flow", "general", "bank", "securities")


def _in_list(names) -> str:
    return ", ".join(f"'{n}'" for n in names)


def rule_features_sql(vocabulary: str | None, excluded: tuple[str, ...] | None, trim: bool = True) -> str:
    """DuckDB text of per-table n, k, d, ratio, matched and residual (r) for one rule."""
    key = "trim(t.token)" if trim else "t.token"
    term = "trim(term)" if trim else "term"
    vocab = (f"SELECT {term} AS term, count(*) AS occ FROM term_lists WHERE name = '{vocabulary}' GROUP BY 1"
             if vocabulary else "SELECT NULL::VARCHAR AS term, 0::BIGINT AS occ WHERE false")
    excl = (f"SELECT DISTINCT trim(term) AS term FROM term_lists WHERE name IN ({_in_list(excluded)})"
            if excluded else "SELECT NULL::VARCHAR AS term WHERE false")
    return f"""
WITH bags AS ({FILTERED_BAGS_SQL}),
vocab AS ({vocab}),
excl AS ({excl}),
toks AS (SELECT table_id, unnest(range(len(tokens))) AS pos, unnest(tokens) AS token FROM bags),
hits AS (SELECT t.table_id, t.token, t.pos, v.occ FROM toks t JOIN vocab v ON {key} = v.term),
agg AS (SELECT table_id, sum(occ) AS k FROM hits GROUP BY 1),
mfirst AS (SELECT table_id, token, min(pos) AS p FROM hits GROUP BY 1, 2),
mlist AS (SELECT table_id, list(token ORDER BY p) AS matched FROM mfirst GROUP BY 1),
rfirst AS (SELECT table_id, token, min(pos) AS p FROM toks t
           WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.term = trim(t.token)) GROUP BY 1, 2),
rlist AS (SELECT table_id, list(token ORDER BY p) AS residual FROM rfirst GROUP BY 1)
SELECT b.table_id, b.n::INT AS n, coalesce(agg.k, 0)::BIGINT AS k,
       len(coalesce(mlist.matched, []::VARCHAR[]))::INT AS d,
       CASE WHEN b.n = 0 THEN NULL ELSE coalesce(agg.k, 0) / b.n END AS ratio,
       coalesce(mlist.matched, []::VARCHAR[]) AS matched,
       coalesce(rlist.residual, []::VARCHAR[]) AS residual,
       len(coalesce(rlist.residual, []::VARCHAR[]))::INT AS r
FROM bags b LEFT JOIN agg USING (table_id) LEFT JOIN mlist USING (table_id) LEFT JOIN rlist USING (table_id)
"""


def clean_products_sql(expr: str) -> str:
    """DuckDB text of product-name cleaning: noise characters removed, empty and numeric names dropped."""
    cleaned = (f"list_filter(list_transform({expr}, lambda p: regexp_replace(p, '[一二三四六—]', '', 'g')), "
               "lambda p: p <> '' AND NOT regexp_full_match(p, '[0-9]+'))")
    return ordered_distinct_sql(cleaned)


GENERAL_SQL = f"""
SELECT DISTINCT table_id, '主营构成表' AS label, {clean_products_sql('residual')} AS products
FROM ({rule_features_sql('general', ('general', 'stop_general'))})
WHERE ratio > 0.75 AND k > 19 AND k < 39 AND n > 7 AND r > 1
"""

BANK_SQL = f"""
SELECT table_id, '主营构成表' AS label, residual AS products
FROM ({rule_features_sql('bank', ('stop_bank',))})
WHERE k > 10 AND ratio > 0.55 AND d > 2 AND n > 3 AND r < 25
"""

SECURITIES_SQL = f"""
SELECT table_id, '主营构成表' AS label, matched AS products
FROM ({rule_features_sql('securities', None)})
WHERE d > 2 AND d < 8
"""
