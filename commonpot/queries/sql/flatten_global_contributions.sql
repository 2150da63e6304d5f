SELECT contribution_id, contribution_code, donor, contribution_year, pledge_date,
    pledged AS pledge_amount_usd, commitment AS commitment_amount_usd,
    received_date, received_currency, received AS received_amount_usd,
    written_off AS writeoff_amount_usd, outstanding::DECIMAL(38, 2) AS outstanding_amount_usd
FROM global_flat
