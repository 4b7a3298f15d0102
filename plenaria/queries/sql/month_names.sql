-- The months as they are spoken.
SELECT
    unnest(range(1, 13)) AS month_no,
    unnest([
        'janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho',
        'julho', 'agosto', 'setembro', 'outubro', 'novembro', 'dezembro'
    ]) AS month_name
