-- Monthly revenue per payment mode and outcome.
WITH mix AS (
    SELECT annee, mois, mode_paiement, count(*) AS nb_commandes,
           sum(amount)::DECIMAL(20, 2) AS chiffre_affaires,
           sum(if(status = 'livree', amount, 0))::DECIMAL(20, 2) AS delivered_revenue,
           sum(if(status = 'retournee', amount, 0))::DECIMAL(20, 2) AS returned_revenue,
           sum(if(status = 'annulee', amount, 0))::DECIMAL(20, 2) AS cancelled_revenue,
           sum(if(status IN ('en_cours', 'en_preparation', 'expedie'), amount, 0))::DECIMAL(20, 2)
               AS open_revenue,
           sum(if(status = 'inconnu', amount, 0))::DECIMAL(20, 2) AS unknown_revenue
    FROM (SELECT *, statut_commande AS status, montant_ligne AS amount FROM dated_orders)
    GROUP BY ALL
)
SELECT *, nb_commandes / sum(nb_commandes) OVER (PARTITION BY annee, mois) AS order_share FROM mix
