SELECT pooled_fund_name, pledge_amt, paid_amt, pledge_date, paid_date
FROM fund_contributions
WHERE fiscal_year = 2026 AND donor_name = 'United States'
