WITH examples AS (
    SELECT quarters_used, coalesce(revenue, 0) AS score, audited
    FROM ($early_tax_features)
    WHERE audited IS NOT NULL
), ranked AS (
    SELECT
        *,
        count(*) FILTER (audited) OVER horizon AS positives,
        count(*) FILTER (NOT audited) OVER horizon AS negatives,
        count(*) FILTER (audited) OVER (horizon ORDER BY score DESC) AS true_positives,
        count(*) FILTER (NOT audited) OVER (horizon ORDER BY score DESC) AS false_positives,
        (rank() OVER (horizon ORDER BY score) + count(*) OVER (horizon ORDER BY score)) / 2 AS mid_rank
    FROM examples
    WINDOW horizon AS (PARTITION BY quarters_used)
)
SELECT DISTINCT ON (quarters_used)
    quarters_used,
    positives,
    negatives,
    (sum(mid_rank) FILTER (audited) OVER (PARTITION BY quarters_used) - positives * (positives + 1) / 2)
        / (positives * negatives) AS auc,
    score AS cutoff,
    true_positives,
    false_positives
FROM ranked
WHERE positives > 0 AND negatives > 0
ORDER BY true_positives * negatives - false_positives * positives DESC, score DESC
