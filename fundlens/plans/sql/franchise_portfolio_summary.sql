-- The actuals report rolled up to franchises.
SELECT f.franchise_id, max(a.franchise_name) AS franchise_name, count(*) AS funds,
       CAST(sum(a.total_credit) AS DECIMAL(38, 2)) AS total_credit,
       CAST(sum(a.total_debit) AS DECIMAL(38, 2)) AS total_debit,
       CAST(sum(a.projected_balance) AS DECIMAL(38, 2)) AS projected_balance
FROM (/*include:portfolio_actuals*/) AS a
JOIN funds f ON f.fund_id = a.fund_id
GROUP BY f.franchise_id
