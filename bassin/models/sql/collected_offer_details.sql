SELECT * FROM stg_offers WHERE type_d_offre_d_emploi = 'Offres d''emploi collectées' AND type_d_emploi <> 'Total'
