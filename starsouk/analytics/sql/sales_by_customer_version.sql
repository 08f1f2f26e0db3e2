-- Monthly sales by the customer's segment and city on the order date.
SELECT annee, mois, coalesce(segment, 'Inconnu') AS segment, coalesce(ville, 'Inconnue') AS ville,
       count(*) AS nb_commandes, count(DISTINCT f.id_client) AS nb_clients_actifs,
       sum(montant_ligne)::DECIMAL(20, 2) AS chiffre_affaires
FROM dated_orders f
LEFT JOIN (SELECT * FROM customer_history WHERE id_client <> '') v
    ON v.id_client = f.id_client
    AND date_complete >= if(version = 1, DATE '0001-01-01', date_debut_validite)
    AND date_complete < coalesce(date_fin_validite, DATE '9999-12-31')
GROUP BY ALL
