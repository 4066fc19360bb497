WITH bands (age, label, is_active, rank) AS (
    VALUES ('Y_LT15', 'Moins de 15 ans', false, 1),
           ('Y15T24', '15 à 24 ans', true, 2),
           ('Y25T54', '25 à 54 ans', true, 3),
           ('Y55T64', '55 à 64 ans', true, 4),
           ('Y_GE65', '65 ans et plus', false, 5)
)
SELECT DISTINCT age AS code_tranche_age, coalesce(label, age) AS libelle_tranche_age,
       coalesce(is_active, false) AS est_population_active, coalesce(rank, 99) AS ordre_affichage
FROM stg_population LEFT JOIN bands USING (age)
