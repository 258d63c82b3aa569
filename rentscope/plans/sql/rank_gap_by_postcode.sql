-- Rank of each shared postcode in both markets.
WITH {long_term_rows}, {short_term_rows}, {compared},
r AS (SELECT postalCode,
  CASE WHEN avg_long_term_income IS NOT NULL THEN CAST(rank() OVER (
    PARTITION BY avg_long_term_income IS NULL ORDER BY avg_long_term_income DESC) AS INTEGER) END AS long_term_rank,
  CASE WHEN avg_short_term_income IS NOT NULL THEN CAST(rank() OVER (
    PARTITION BY avg_short_term_income IS NULL ORDER BY avg_short_term_income DESC) AS INTEGER) END AS short_term_rank
  FROM compared)
SELECT postalCode, long_term_rank, short_term_rank, long_term_rank - short_term_rank AS rank_gap FROM r
