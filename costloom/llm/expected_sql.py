"""DuckDB reference queries that give the expected test results for corpus queries, where SQL can express them."""

_WORDS = r"""
texts AS (SELECT doc_id, source, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)"""

REPEATED_SUBSTRINGS = f"""
WITH {_WORDS},
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS spelled FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT doc_id, place, word, count(spelled) OVER (PARTITION BY spelled) AS copies FROM windows),
judged AS (
    SELECT *, max(copies) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def _other_docs_count_sql(ngram_cols: str) -> str:
    return f"count(*) OVER (PARTITION BY {ngram_cols}) - count(*) OVER (PARTITION BY doc_id, {ngram_cols})"


BACKOFF_SCORES = f"""
WITH {_WORDS},
trigrams AS (
    SELECT *, lag(word, 2) OVER own AS older, lag(word) OVER own AS old FROM words
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
counted AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0, {_other_docs_count_sql("word")} AS n1,
        {_other_docs_count_sql("old, word")} AS n2, {_other_docs_count_sql("older, old, word")} AS n3
    FROM trigrams),
scored AS (
    SELECT doc_id, least(place, sign(n1) + sign(n2) + sign(n3)) AS known, least(place, 3) - known AS backoffs,
        [1 / (n0 + 1), n1 / n0, n2 / lag(n1) OVER own, n3 / lag(n2) OVER own] AS ratios
    FROM counted WINDOW own AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(known) AS n_words, count(*) FILTER (known = 0) AS n_unknown,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(log10(ratios[known + 1] * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM (SELECT doc_id FROM documents) LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""
