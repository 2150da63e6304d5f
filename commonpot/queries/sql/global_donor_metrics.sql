SELECT unnest(range(1, 7))::INT AS metric_no,
    unnest([
        'USG CERF contribution records', 'USG pledged amount', 'USG committed amount',
        'USG received / paid amount', 'USG writeoff amount', 'USG outstanding amount'
    ]) AS metric_name,
    unnest([coalesce(figure, 0)::DECIMAL(38, 2) FOR figure IN figures]) AS metric_value
FROM (
    SELECT [
        count(*), sum(pledged), sum(commitment), sum(received), sum(written_off), sum(outstanding)
    ] AS figures
    FROM global_donor_rows
)
