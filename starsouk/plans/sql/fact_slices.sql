-- The totals of ten slices of the fact.
WITH flagged AS (
    SELECT quantite, montant_ligne, id_temps BETWEEN 20250301 AND 20250331 AS "month",
           id_region = 1 AS region,
           id_client = (SELECT id_client FROM fact_orders
                        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS customer,
           id_produit = (SELECT id_produit FROM fact_orders
                         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS product,
           id_livreur = (SELECT id_livreur FROM fact_orders
                         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS courier,
           mode_paiement = (SELECT mode_paiement FROM fact_orders
                            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS payment,
           statut_commande = 'livree' AS delivered, a_retour = 1 AS returned
    FROM fact_orders
)
SELECT slice_name, count(*) FILTER (inside) AS nb_commandes,
       sum(if(inside, quantite, 0))::BIGINT AS total_articles,
       sum(if(inside, montant_ligne, 0))::DECIMAL(20, 2) AS chiffre_affaires
FROM (
    SELECT *, "month" AND region AS month_region, "month" AND product AS month_product FROM flagged
)
UNPIVOT (inside FOR slice_name IN (COLUMNS(* EXCLUDE (quantite, montant_ligne))))
GROUP BY ALL
