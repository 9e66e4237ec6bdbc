-- Member target, status text, own-account label and effective contract date per fund.
SELECT fund_id,
       CAST(CASE WHEN replanned_members IS NULL OR replanned_members = 0 THEN planned_members
                 ELSE replanned_members END AS INTEGER) AS member_target,
       CASE status
         WHEN 1 THEN 'Não mapeado' WHEN 2 THEN 'Mapeado' WHEN 3 THEN 'Em negociação'
         WHEN 4 THEN 'Concorrente' WHEN 5 THEN 'Comum' WHEN 6 THEN 'Juntando' WHEN 7 THEN 'Junção'
         WHEN 8 THEN 'Unificando' WHEN 9 THEN 'Unificado' WHEN 10 THEN 'Rescindindo'
         WHEN 11 THEN 'Rescindido' WHEN 12 THEN 'Realizado' WHEN 13 THEN 'Desistente'
         WHEN 14 THEN 'Pendente' END AS status_label,
       CASE WHEN wants_own_account THEN 'SIM' ELSE 'NÃO' END AS own_account_label,
       CASE WHEN contract_at IS NULL OR contract_at > registered_at THEN registered_at
            ELSE contract_at END AS effective_contract_at
FROM funds
