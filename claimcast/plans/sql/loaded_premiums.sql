SELECT *, date_calendar_month_accounting_basis AS accounting_month
FROM premiums
LEFT JOIN expense_loads USING (state, product, carrier)
WHERE accounting_month IS NOT NULL AND carrier != 'ostrevane'
