-- Actuals funds whose projected balance is below zero.
SELECT fund_id, franchise_name, fund_name, total_credit, total_debit, projected_balance
FROM (/*include:portfolio_actuals*/) AS a
WHERE projected_balance < 0
