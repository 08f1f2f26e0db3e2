"""The warehouse data model: source columns, star schema, marts and auxiliary tables.

Column names come from the shop's French source systems; see the README for a glossary.
"""

from __future__ import annotations

from starsouk.settings import DEFAULTS
from starsouk.storage.table import Layout, Table

CALENDAR_START = DEFAULTS.calendar.start
CALENDAR_END = DEFAULTS.calendar.end

# Placeholders for missing or unmatched values.
UNKNOWN = "Inconnu"
UNKNOWN_PLACE = "Inconnue"
UNKNOWN_REGION = "Autre Maroc"
UNKNOWN_REGION_KEY = -1
UNKNOWN_COURIER = "INCONNU"
UNKNOWN_STATUS = "inconnu"
DEFAULT_SEGMENT = "Standard"

DELIVERED = "livree"
RETURNED = "retournee"
CANCELLED = "annulee"
OPEN_STATUSES = ("en_cours", "en_preparation", "expedie")

# The string columns of each source.
ORDER_FIELDS = (
    "id_commande",
    "id_client",
    "id_produit",
    "date_commande",
    "date_livraison",
    "quantite",
    "prix_unitaire",
    "statut",
    "mode_paiement",
    "ville_livraison",
    "id_livreur",
)
CUSTOMER_FIELDS = (
    "id_client",
    "nom",
    "prenom",
    "email",
    "sexe",
    "date_naissance",
    "ville",
    "date_inscription",
    "canal_acquisition",
)
PRODUCT_FIELDS = (
    "id_produit",
    "nom",
    "categorie",
    "sous_categorie",
    "marque",
    "fournisseur",
    "prix_catalogue",
    "origine_pays",
    "date_creation",
    "actif",
)
CITY_FIELDS = (
    "code_ville",
    "nom_ville_standard",
    "province",
    "region_admin",
    "zone_geo",
    "population",
    "code_postal",
)
PRODUCT_DESCRIPTORS = (
    "categorie",
    "sous_categorie",
    "marque",
    "fournisseur",
    "origine_pays",
)

# Sort key that orders records across all deliveries, most significant column first.
DELIVERY_METADATA = {
    "received_at": "timestamp_ntz",
    "file_id": "bigint",
    "record_no": "int",
}

IN_CALENDAR = f"id_temps BETWEEN {CALENDAR_START:%Y%m%d} AND {CALENDAR_END:%Y%m%d}"

# yyyyMM; dates outside the calendar (mistyped years) share period 0 to bound the partition count.
PERIOD = f"IF({IN_CALENDAR}, id_temps div 100, 0)"

DIM_DATE = Table(
    "dim_temps",
    {
        "id_temps": "int",
        "date_complete": "date",
        "jour": "smallint",
        "mois": "smallint",
        "nom_mois": "varchar(20)",
        "trimestre": "smallint",
        "annee": "smallint",
        "semaine": "smallint",
        "jour_semaine": "smallint",
        "nom_jour": "varchar(20)",
        "est_weekend": "smallint",
        "est_ramadan": "smallint",
    },
    primary_key="id_temps",
    not_null=("date_complete",),
    defaults={"est_weekend": "0", "est_ramadan": "0"},
)

DIM_REGION = Table(
    "dim_region",
    {
        "id_region": "int",
        "code_ville": "varchar(20)",
        "nom_ville_standard": "varchar(100)",
        "province": "varchar(150)",
        "region_admin": "varchar(150)",
        "zone_geo": "varchar(50)",
        "population": "int",
        "code_postal": "int",
    },
    primary_key="id_region",
)

CUSTOMER_ATTRIBUTES = {
    "id_client": "varchar(20)",
    "nom_complet": "varchar(200)",
    "nom": "varchar(100)",
    "prenom": "varchar(100)",
    "email": "varchar(200)",
    "email_valide": "boolean",
    "sexe": "varchar(10)",
    "age": "int",
    "ville": "varchar(100)",
    "region_admin": "varchar(150)",
    "zone_geo": "varchar(50)",
    "segment": "varchar(50)",
    "date_inscription": "date",
    "canal_acquisition": "varchar(50)",
}

DIM_CUSTOMER = Table(
    "dim_client",
    {
        "sk_client": "bigint",
        **CUSTOMER_ATTRIBUTES,
        "date_debut_validite": "date",
        "date_fin_validite": "date",
        "est_courant": "boolean",
        "version": "smallint",
    },
    primary_key="sk_client",
    not_null=("date_debut_validite",),
    defaults={"est_courant": "TRUE", "version": "1"},
    merge_key="id_client",
)

# The customer dimension columns that show a customer's change history.
CUSTOMER_HISTORY_COLUMNS = (
    "sk_client",
    "id_client",
    "version",
    "ville",
    "segment",
    "email",
    "date_debut_validite",
    "date_fin_validite",
    "est_courant",
)

PRODUCT_ATTRIBUTES = {
    "id_produit": "varchar(20)",
    "nom_produit": "varchar(300)",
    "categorie": "varchar(100)",
    "sous_categorie": "varchar(100)",
    "marque": "varchar(100)",
    "fournisseur": "varchar(150)",
    "origine_pays": "varchar(100)",
    "prix_catalogue": "decimal(10,2)",
    "tranche_prix": "varchar(30)",
    "prix_manquant": "smallint",
    "actif": "boolean",
    "date_creation": "date",
}

DIM_PRODUCT = Table(
    "dim_produit",
    {"sk_produit": "bigint", **PRODUCT_ATTRIBUTES},
    primary_key="sk_produit",
    unique=("id_produit",),
    defaults={"prix_manquant": "0"},
    hidden={**DELIVERY_METADATA, "outcome": "string"},
    merge_key="id_produit",
)

FACT_ORDERS = Table(
    "fact_commandes",
    {
        "id_fait": "bigint",
        "id_commande": "varchar(20)",
        "id_client": "varchar(20)",
        "id_produit": "varchar(20)",
        "id_temps": "int",
        "id_region": "int",
        "quantite": "int",
        "prix_unitaire": "decimal(10,2)",
        "montant_ligne": "decimal(10,2)",
        "statut_commande": "varchar(50)",
        "mode_paiement": "varchar(50)",
        "ville_livraison": "varchar(100)",
        "id_livreur": "varchar(20)",
        "date_livraison": "date",
        "a_retour": "smallint",
    },
    primary_key="id_fait",
    defaults={"a_retour": "0"},
    hidden={
        "load_no": "int",
        **DELIVERY_METADATA,
        "old_id_client": "string",
        "periode": "int",
    },
    layout=Layout(
        partition_column="periode",
        partition_value=PERIOD,
        sort_by=("id_temps", "id_region", "statut_commande"),
        bloom_filters=("id_client", "id_produit", "id_livreur"),
    ),
)

DIMENSIONS = (DIM_DATE, DIM_REGION, DIM_CUSTOMER, DIM_PRODUCT)
STAR_TABLES = (*DIMENSIONS, FACT_ORDERS)

REGION_MART = Table(
    "mv_ventes_region",
    {
        "region_admin": "string",
        "nom_ville_standard": "string",
        "zone_geo": "string",
        "annee": "smallint",
        "mois": "smallint",
        "nom_mois": "string",
        "trimestre": "smallint",
        "est_ramadan": "smallint",
        "nb_commandes": "bigint",
        "chiffre_affaires": "decimal(20,2)",
        "panier_moyen": "double",
        "total_articles": "bigint",
        "nb_retours": "bigint",
        "taux_retour_pct": "decimal(5,2)",
    },
)

CATEGORY_MART = Table(
    "mv_perf_categorie",
    {
        "categorie": "string",
        "sous_categorie": "string",
        "marque": "string",
        "tranche_prix": "string",
        "annee": "smallint",
        "mois": "smallint",
        "est_ramadan": "smallint",
        "total_quantite": "bigint",
        "chiffre_affaires": "decimal(20,2)",
        "nb_retours": "bigint",
        "taux_retour_pct": "decimal(5,2)",
    },
)

MONTHLY_MART = Table(
    "mv_perf_mensuelle",
    {
        "annee": "smallint",
        "mois": "smallint",
        "nom_mois": "string",
        "trimestre": "smallint",
        "est_ramadan": "smallint",
        "nb_commandes": "bigint",
        "nb_clients_actifs": "bigint",
        "chiffre_affaires": "decimal(20,2)",
        "panier_moyen": "double",
        "nb_retours": "bigint",
        "taux_retour_pct": "decimal(5,2)",
    },
)

MARTS = (REGION_MART, CATEGORY_MART, MONTHLY_MART)

REJECTED_ORDERS = Table(
    "rejected_orders",
    {
        "line_no": "bigint",
        **DELIVERY_METADATA,
        **dict.fromkeys(ORDER_FIELDS, "string"),
        "reason": "string",
        "first_line_no": "bigint",
        "bad_value": "string",
    },
)

REJECTED_PRODUCTS = Table(
    "rejected_products",
    {
        "line_no": "bigint",
        **DELIVERY_METADATA,
        **dict.fromkeys(PRODUCT_FIELDS, "string"),
        "reason": "string",
    },
)

REFUSED_FILES = Table(
    "refused_files",
    {
        "source_name": "string",
        "file_id": "bigint",
        "path": "string",
        "received_at": "timestamp_ntz",
        "verdict": "string",
        "content": "string",
    },
)

# Full change log for each updated customer, used to rebuild SCD2 versions when updates arrive late.
CUSTOMER_CHANGES = Table(
    "customer_changes",
    {"update_id": "bigint", "change_date": "date", **CUSTOMER_ATTRIBUTES},
)

# The files claimed by each update run, identified by a digest of name and content.
CLAIMED_FILES = Table("taken_files", {"digest": "string", "run_no": "int"})

ADOPTED_SPELLINGS = Table(
    "adopted_spellings", {"spelling": "string", "nom_ville_standard": "string"}
)

SIDE_TABLES = (
    REJECTED_ORDERS,
    REJECTED_PRODUCTS,
    REFUSED_FILES,
    CUSTOMER_CHANGES,
    CLAIMED_FILES,
    ADOPTED_SPELLINGS,
)
