WITH cells AS (
    SELECT code_departement, [type_d_emploi, qualification]::JSON AS kind, date, sum(nombre_d_offres_d_emploi) AS n
    FROM collected_offer_details
    WHERE code_departement IS NOT NULL AND date IS NOT NULL AND nombre_d_offres_d_emploi IS NOT NULL
    GROUP BY ALL
),
a_year_on AS (
    SELECT code_departement, kind, (date + INTERVAL 1 YEAR)::DATE AS date, n AS m FROM cells
),
comparable AS (
    SELECT date, year(date)::INT AS annee, (count(*) OVER (PARTITION BY year(date)))::INT AS months
    FROM (SELECT date FROM cells INTERSECT SELECT date FROM a_year_on)
),
pairs AS (
    SELECT code_departement, kind, annee, months, sum(coalesce(n, 0)) AS later, sum(coalesce(m, 0)) AS earlier
    FROM cells
    FULL JOIN a_year_on USING (code_departement, kind, date)
    JOIN comparable USING (date)
    GROUP BY ALL
),
grown AS (
    SELECT *, nullif(sum(later) OVER country, 0) / nullif(sum(earlier) OVER country, 0) - 1 AS growth,
           coalesce(sum(later) OVER kinds / nullif(sum(earlier) OVER kinds, 0) - 1, 0) AS kind_growth
    FROM pairs
    WINDOW country AS (PARTITION BY annee), kinds AS (PARTITION BY annee, kind)
)
SELECT code_departement, annee, months, sum(earlier)::BIGINT AS offers_before, sum(later)::BIGINT AS offers,
       sum(earlier * growth) AS national_effect, sum(earlier * (kind_growth - growth)) AS mix_effect,
       sum(later - earlier * (1 + kind_growth)) AS local_effect
FROM grown
WHERE growth IS NOT NULL
GROUP BY ALL
