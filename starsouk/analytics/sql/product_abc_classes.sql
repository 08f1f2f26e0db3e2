-- The catalogue ranked by delivered revenue.
WITH sales AS (
    SELECT p.id_produit, actif, coalesce(sum(montant_ligne), 0)::DECIMAL(20, 2) AS chiffre_affaires
    FROM dim_product p
    LEFT JOIN fact_orders f ON f.id_produit = p.id_produit AND statut_commande = 'livree'
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS product_rank, sum(chiffre_affaires) OVER best AS running,
           sum(chiffre_affaires) OVER () AS whole
    FROM sales WINDOW best AS (ORDER BY chiffre_affaires DESC, id_produit)
)
SELECT * EXCLUDE (running, whole), running::DOUBLE / nullif(whole, 0)::DOUBLE AS cumulative_share,
       CASE
           WHEN running - chiffre_affaires < 0.80 * whole THEN 'A'
           WHEN running - chiffre_affaires < 0.95 * whole THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
