-- Per collection portfolio: actuals funds, summed projected balance, negative funds.
SELECT f.collection_portfolio, count(*) AS funds,
       CAST(sum(a.projected_balance) AS DECIMAL(38, 2)) AS projected_balance,
       count(*) FILTER (WHERE a.projected_balance < 0) AS negative_funds
FROM (/*include:portfolio_actuals*/) AS a
JOIN funds f ON f.fund_id = a.fund_id
GROUP BY f.collection_portfolio
