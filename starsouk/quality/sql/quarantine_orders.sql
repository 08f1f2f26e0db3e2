-- The raw order rows that do not reach the fact.
SELECT line_no, id_commande, reason, if(reason = 'duplicate', first_line_no, NULL) AS first_line_no,
       CASE reason
           WHEN 'bad_date' THEN date_commande
           WHEN 'bad_quantity' THEN quantite
           WHEN 'bad_price' THEN prix_unitaire
       END AS bad_value
FROM screened_orders WHERE reason IS NOT NULL
