-- Initial and current fee as fractions of the budget; the current ratio rounded half away from zero
-- with integer arithmetic on cents, since DuckDB divides decimals as doubles.
WITH piv AS (
  SELECT fund_id,
         max(amount) FILTER (WHERE fee_type = 6) AS initial_fee,
         CASE WHEN bool_or(fee_type = 4) THEN max(amount) FILTER (WHERE fee_type = 4)
              ELSE max(amount) FILTER (WHERE fee_type = 6) END AS current_fee
  FROM fund_fees WHERE fee_type IN (4, 6) GROUP BY fund_id
), cents AS (
  SELECT f.fund_id, f.budget, p.initial_fee, p.current_fee,
         CAST(p.current_fee * 100 AS HUGEINT) AS a, CAST(f.budget * 100 AS HUGEINT) AS b
  FROM funds f JOIN piv p ON p.fund_id = f.fund_id
)
SELECT fund_id, budget, initial_fee, current_fee,
       CASE WHEN budget <> 0 THEN CAST(initial_fee AS DOUBLE) / CAST(budget AS DOUBLE) END AS initial_ratio,
       CASE WHEN budget <> 0 AND current_fee IS NOT NULL THEN
         CAST(CAST(sign(a) * sign(b) * ((200 * abs(a) + abs(b)) // (2 * abs(b))) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2))
       END AS current_ratio
FROM cents
