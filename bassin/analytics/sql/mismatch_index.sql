WITH shares AS (
    SELECT annee_mois, code_region, nb_alloc, nb_offres,
           nb_alloc / nullif(sum(nb_alloc) OVER country, 0) - nb_offres / nullif(sum(nb_offres) OVER country, 0) AS gap
    FROM territory_month_panel
    WHERE nb_alloc >= 0 AND nb_offres >= 0
    WINDOW country AS (PARTITION BY annee_mois)
),
regions AS (
    SELECT annee_mois, count(*) AS n, sum(nb_alloc) AS u, sum(nb_offres) AS v, sum(abs(gap)) AS gross, sum(gap) AS net
    FROM shares
    GROUP BY annee_mois, code_region
)
SELECT annee_mois, sum(n)::BIGINT AS territories, sum(u)::BIGINT AS claimants, sum(v)::BIGINT AS offers,
       sum(gross) / 2 AS between_territories, sum(abs(net)) / 2 AS between_regions
FROM regions
GROUP BY annee_mois
