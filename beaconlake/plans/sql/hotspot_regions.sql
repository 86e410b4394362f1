WITH RECURSIVE dense AS (
    SELECT floor(1024 * latitude)::INT AS cell_y, floor(1024 * longitude)::INT AS cell_x, count(*) AS fix_count
    FROM fixes
    GROUP BY ALL
    HAVING fix_count >= 5
),
touching AS (
    SELECT [a.cell_y, a.cell_x] AS cell, [b.cell_y, b.cell_x] AS beside
    FROM dense AS a
    JOIN dense AS b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND abs(a.cell_x - b.cell_x) <= 1
),
smallest (cell, region) USING KEY (cell) AS (
    SELECT [cell_y, cell_x], [cell_y, cell_x] FROM dense
    UNION ALL
    SELECT beside, min(smallest.region)
    FROM smallest
    JOIN touching USING (cell)
    JOIN recurring.smallest AS known ON known.cell = beside AND smallest.region < known.region
    GROUP BY beside
)
SELECT cell_y, cell_x, fix_count, region[1] AS region_y, region[2] AS region_x,
    count(*) OVER (PARTITION BY region) AS region_cells,
    sum(fix_count) OVER (PARTITION BY region)::BIGINT AS region_fixes
FROM dense
JOIN smallest ON cell = [cell_y, cell_x]
