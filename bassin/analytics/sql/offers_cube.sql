SELECT grouping(annee, code_region, type_d_emploi, qualification)::INT AS rolled_up,
       annee, code_region, type_d_emploi, qualification,
       sum(nombre_d_offres_d_emploi)::BIGINT AS offers, count(DISTINCT code_departement) AS territories
FROM (SELECT *, year(date)::INT AS annee FROM collected_offer_details)
GROUP BY CUBE (annee, code_region, type_d_emploi, qualification)
HAVING count(*) > 0
