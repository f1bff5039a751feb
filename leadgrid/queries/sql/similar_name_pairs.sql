-- uses: leads_mart
WITH names AS (
    SELECT place_id, pincode, list_distinct(list_transform(range(1, length(folded) - 1), lambda i: substr(folded, i, 3))) AS grams
    FROM (SELECT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS folded FROM leads_mart)
    WHERE length(folded) >= 3
)
SELECT
    a.place_id AS place_a,
    b.place_id AS place_b,
    pincode,
    len(list_intersect(a.grams, b.grams)) / list_unique(a.grams || b.grams) AS similarity
FROM names a JOIN names b USING (pincode)
WHERE place_a < place_b AND similarity >= 0.7
