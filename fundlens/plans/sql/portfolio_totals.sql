-- The actuals report by each choice of franchise, collection portfolio and client type.
WITH report AS (/*include:portfolio_actuals*/)
SELECT f.franchise_id, f.collection_portfolio, f.client_type, count(*) AS funds,
       CAST(sum(r.total_credit) AS DECIMAL(38,2)) AS total_credit, CAST(sum(r.total_debit) AS DECIMAL(38,2)) AS total_debit,
       CAST(sum(r.total_credit) - sum(r.total_debit) AS DECIMAL(38,2)) AS projected_balance
FROM report r JOIN funds f ON f.fund_id = r.fund_id
GROUP BY GROUPING SETS ((f.franchise_id, f.collection_portfolio, f.client_type), (f.franchise_id, f.collection_portfolio),
  (f.franchise_id, f.client_type), (f.collection_portfolio, f.client_type), (f.franchise_id), (f.collection_portfolio), (f.client_type), ())
HAVING count(*) > 0
