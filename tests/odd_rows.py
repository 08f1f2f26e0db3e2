"""Small edge-case feeds. All names, addresses and malformed files are synthetic test data."""

from __future__ import annotations

import json
from datetime import date, datetime

from starsouk.schema import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS


def rows_with_values(column: str, *values: object) -> list[dict]:
    """Return one row per value, overriding only the given column."""
    return [{column: value} for value in values]


def catalog(*products: object) -> str:
    """Serialize products as a JSON catalog document."""
    return json.dumps({"produits": list(products)})


def make_order_csv(*order_ids: str, quantity: str = "1") -> str:
    """Build CSV content with a header and one default record per order ID."""
    records = [
        f"{id_},C1,P1,2026-06-01,,{quantity},10,ok,carte,vil,L1" for id_ in order_ids
    ]
    return "\n".join([",".join(ORDER_FIELDS), *records])


ORDERS = [
    dict.fromkeys(ORDER_FIELDS),
    {"id_commande": ""},
    {"id_commande": "bad first", "quantite": "-1"},
    {"id_commande": "bad first", "statut": None},
    *[{"id_commande": "thrice"}] * 3,
    {"id_commande": "thrice ", "id_client": "C2", "id_produit": "P2"},
    {"id_commande": "overtaken", "received_at": datetime(2026, 12, 1)},
    {"id_commande": "overtaken", "received_at": datetime(2026, 5, 1), "quantite": "7"},
    {"id_commande": "x" * 21, "id_livreur": "\U0001f381" * 20},
    {"line_no": 2**62, "id_livreur": "\U0001f381" * 20},
    {"line_no": -5, "id_client": "C2"},
    *rows_with_values(
        "received_at", datetime(2025, 1, 22, 23, 59), datetime(2025, 1, 23)
    ),
    *rows_with_values("received_at", datetime(2024, 12, 1), datetime(2027, 3, 1)),
    *rows_with_values(
        "date_commande",
        "5/3/2024",
        "mAR 10 2024",
        "11-03-2024",
        "2025/3/29",
        "2025-3-30",
    ),
    *rows_with_values(
        "date_commande",
        "2019-01-01",
        "2030-12-31",
        "2018-12-31",
        "1500-03-01",
        "9999-12-31",
    ),
    *rows_with_values(
        "date_commande",
        "31/02/2025",
        "23/06/25",
        " 2025-01-15",
        "2025-01-15\n",
        "0000-01-01",
    ),
    *rows_with_values(
        "date_livraison", None, "demain", "2025-01-14", "2025-01-15", "Feb 29 2028"
    ),
    *rows_with_values(
        "quantite",
        "0",
        "0.4",
        "2.5",
        "1e1",
        " 3 ",
        "+2",
        ".5",
        "5.",
        "1,5",
        "NaN",
        "inf",
        None,
    ),
    *rows_with_values(
        "prix_unitaire",
        "0.004",
        "0.125",
        "0.135",
        "50",
        "50.01",
        "2",
        "1.99",
        "0",
        "-1",
    ),
    *rows_with_values(
        "prix_unitaire", "1e12", "99999999.994", "99999999.995", "0.0000004"
    ),
    {"quantite": "2147483647.4", "prix_unitaire": "0.01"},
    {"quantite": "2147483647.5", "prix_unitaire": "0.01"},
    *rows_with_values(
        "statut", "\xa0OK\t", "KO", "RETOURNEE", "livrée", "en cours", "expedie", None
    ),
    *rows_with_values("mode_paiement", "CARTE", "", None, "x" * 51),
    *rows_with_values(
        "ville_livraison",
        "",
        "  ",
        None,
        " v2\xa0",
        "FÈS",
        "fe\u0300s",
        "fez",
        "m'ZAK-sur-é",
    ),
    *rows_with_values(
        "ville_livraison", "vile 1", "ville", "x", "Inconnue", "double", "y" * 101
    ),
    *rows_with_values("id_livreur", "", " ", None, "INCONNU"),
    *rows_with_values(
        "id_client",
        "",
        None,
        "c1",
        "ghost",
        "older",
        "blank twin",
        "twice",
        "to blank",
        "new",
    ),
    *rows_with_values(
        "id_produit", "", None, "ghost", "P2", "P3", "P4", "again", "huge", "fresh"
    ),
    *rows_with_values(
        "date_commande", "2026-04-30", "2026-05-09", "2026-05-10", "2026-06-01"
    ),
    {"date_commande": "2026-02-01", "date_livraison": "2026-02-03", "id_livreur": "L9"},
    {
        "date_commande": "2026-02-01",
        "id_produit": "ghost",
        "ville_livraison": "nulle part",
    },
]

CUSTOMERS = [
    {},
    {"ville": "v2", "sexe": " H ", "canal_acquisition": None},
    dict.fromkeys(CUSTOMER_FIELDS),
    {"id_client": "blank twin", "email": " ", "date_inscription": "n/a"},
    {
        "id_client": "older",
        "email": "twin@shop.example",
        "date_inscription": "2022-1-1",
    },
    {
        "id_client": "newer",
        "email": " TWIN@shop.example\t",
        "date_inscription": "2023-01-01",
    },
    {
        "id_client": "tied",
        "email": "twin@shop.example",
        "date_inscription": "2023-01-01",
    },
    {"id_client": "twice", "date_inscription": None, "ville": "Ville 2"},
    {"id_client": "twice", "date_inscription": "2025-02-01"},
    {
        "id_client": "to blank",
        "email": "lost@shop.example",
        "date_inscription": "2020-01-01",
    },
    {"id_client": "", "email": "lost@shop.example"},
    {"nom": " el-IDRISSI\xa0", "prenom": ""},
    {"nom": "n" * 101, "ville": "Double"},
    {"id_client": "tied", "nom": " NOM1"},
    *rows_with_values(
        "email",
        "é@shop.example",
        "a@shop.co.example",
        "a@shop",
        "a@shop.e",
        "a b@shop.example",
    ),
    *rows_with_values(
        "date_naissance",
        "2026-05-01",
        "2026-04-30",
        "1906-04-30",
        "1906-04-29",
        "14/03/2005",
    ),
    *rows_with_values("sexe", "0", "2", "Male", "x"),
]

PRODUCTS = [
    {},
    {"categorie": " H&M ma", "sous_categorie": "l'oasis", "actif": "False"},
    {"categorie": None, "fournisseur": None, "prix_catalogue": None, "actif": "oui"},
    {"categorie": "", "prix_catalogue": "-3", "date_creation": "2025-2-30"},
    dict.fromkeys(PRODUCT_FIELDS),
    {"id_produit": ""},
    {"id_produit": "again", "prix_catalogue": "1"},
    {"id_produit": "again", "prix_catalogue": "99.995", "sous_categorie": "ÉPICES"},
    {"id_produit": "again", "prix_catalogue": "1e9"},
    {"id_produit": "huge", "prix_catalogue": "-100000000"},
    {"nom": 'a "quoted",\r\nbroken \\ name \U0001f381', "date_creation": "2025-06-01"},
    {"nom": "n" * 301},
    *rows_with_values(
        "prix_catalogue", "0", "100", "499.99", "1000", "5000", "sur devis"
    ),
]

CITIES = [
    {},
    {"population": "12 400", "code_postal": "27465.9"},
    {"code_ville": "FES", "nom_ville_standard": "Fès", "population": None},
    {
        "code_ville": "ville 2",
        "nom_ville_standard": "Haut Fès",
        "population": "3000000000",
    },
    {"nom_ville_standard": "Double", "population": "-5"},
    {"nom_ville_standard": "Double"},
    {"nom_ville_standard": "Y"},
]

VARIANTS = [
    {},
    {"base_ville": "fès", "variante": "fez"},
    {"base_ville": "y", "variante": "v1"},
    {"base_ville": "", "variante": "partout"},
    {"base_ville": "nulle", "variante": "nulle part"},
]

EDGE_CASE_PERIODS = [
    {"date_debut": date(2025, 1, 15), "date_fin": date(2025, 1, 15)},
    *[{"date_debut": date(2024, 3, 5), "date_fin": date(2024, 3, 10)}] * 2,
    {"date_debut": date(2024, 3, 10), "date_fin": date(2025, 1, 14), "libelle": None},
    {"date_debut": date(2026, 5, 1)},
    {"date_fin": date(2030, 1, 1)},
    {"date_debut": date(2025, 2, 1), "date_fin": date(2025, 1, 1)},
    {"date_debut": date(1400, 1, 1), "date_fin": date(2000, 1, 1)},
]

CUSTOMER_UPDATES = [
    {"change_date": date(2026, 6, 1), "email": "june@shop.example"},
    *[{"update_id": 2, "change_date": date(2026, 7, 1), "segment": " Pro "}] * 2,
    {
        "change_date": date(2026, 5, 10),
        "ville": "v2",
        "received_at": datetime(2026, 8, 1),
    },
    {
        "change_date": date(2026, 7, 1),
        "segment": None,
        "received_at": datetime(2026, 9, 1),
    },
    {
        "change_date": date(2026, 4, 30),
        "ville": "Fès",
        "received_at": datetime(2026, 9, 1),
    },
    {"change_date": None, "ville": "Fès", "received_at": datetime(2026, 8, 1)},
    {
        "id_client": "",
        "change_date": date(2026, 6, 1),
        "received_at": datetime(2026, 8, 1),
    },
    {
        "id_client": None,
        "change_date": date(2026, 6, 1),
        "received_at": datetime(2026, 8, 1),
    },
    {"id_client": "new", "change_date": date(2026, 6, 1), "email": None, "ville": None},
    {
        "id_client": "new",
        "change_date": date(2026, 5, 2),
        "received_at": datetime(2026, 9, 1),
    },
]

CATALOG_FILES = [
    {
        "content": catalog({"id_produit": "P2", "nom": "last"}),
        "received_at": datetime(2027, 1, 1),
    },
    *[
        {
            "file_id": 2,
            "content": catalog({"id_produit": "fresh", "prix_catalogue": "7.5"}),
        }
    ]
    * 2,
    *rows_with_values(
        "content", None, " \n", '{"produits": [{"id_produit": "P1"}', '{"articles": []}'
    ),
    {
        "content": catalog(
            None, 3, {"id_produit": "P1", "prix_catalogue": 1e9}, {"nom": "no id"}
        )
    },
    {
        "content": catalog(
            {"id_produit": "P3", "actif": True}, {"id_produit": "P3", "nom": 12}
        )
    },
    {"content": catalog({"id_produit": "P2", "nom": "older"})},
]

ORDER_FILES = [
    {"content": make_order_csv("F1", "F2"), "received_at": datetime(2027, 1, 1)},
    *[
        {
            "file_id": 2,
            "content": make_order_csv("F2", "F3", "F3", "thrice", "bad first", ""),
        }
    ]
    * 2,
    {"content": make_order_csv("F4") + ',"unclosed'},
    {"content": make_order_csv("F5", quantity="0")},
    {"content": make_order_csv("F4", "F5")},
    {"content": None},
]

EDGE_CASE_FEEDS = {
    "raw_orders": ORDERS,
    "raw_customers": CUSTOMERS,
    "raw_products": PRODUCTS,
    "raw_cities": CITIES,
    "city_variants": VARIANTS,
    "season_periods": EDGE_CASE_PERIODS,
    "customer_updates": CUSTOMER_UPDATES,
    "catalog_files": CATALOG_FILES,
    "order_files": ORDER_FILES,
}
