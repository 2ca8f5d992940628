SELECT card_id, date_key AS issued_date_key, card_type, client_key, account_key, branch_district_key
FROM keyed_cards
LEFT JOIN dim_date ON full_date = issued_date
LEFT JOIN keyed_rights USING (disp_id)
LEFT JOIN dim_client USING (client_id)
LEFT JOIN unique_account_keys USING (account_id)
