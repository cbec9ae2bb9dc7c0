"""Constants whose values fix the semantics of the feed and the service."""

from __future__ import annotations

# Retailer ids whose archives and lines are loaded by default.
DEFAULT_ALLOWED_RETAILERS: tuple[int, ...] = (9, 10, 12, 15)

# Store-name aliases applied in product documents: retailer id -> (prefix, names
# that get the prefix).  Matching is exact and case-sensitive.
DEFAULT_STORE_ALIASES: dict[int, tuple[str, tuple[str, ...]]] = {
    10: ("Carrefour ", ("Express", "Market")),
}

# Feed file fetched by the daily job, indexed by the local weekday with
# Monday first (Monday .. Sunday).  This is the mapping the job really applies.
DEFAULT_FEED_DAY_BY_WEEKDAY: tuple[str, ...] = (
    "domingo", "martes", "martes", "miercoles", "jueves", "viernes", "sabado",
)

# Time zone of the feed publisher, used to pick the daily feed file.
FEED_TIME_ZONE = "America/Argentina/Buenos_Aires"

# Canonical price-file columns, in the order the clean export writes them.
PRICE_COLUMNS: tuple[str, ...] = (
    "id_comercio", "id_bandera", "id_producto",
    "productos_precio_lista", "productos_descripcion", "productos_marca",
)

# Reject reasons, in the order the validation rules are applied.
REJECT_REASONS: tuple[str, ...] = (
    "missing_barcode", "bad_retailer_id", "retailer_not_allowed",
    "bad_banner_id", "bad_price", "missing_description",
)

# Member file names the loader reads inside each retailer archive.
PRICE_MEMBER = "productos.csv"
RETAILER_MEMBER = "comercio.csv"

# Body of the lookup service's answer for an unknown barcode.
NOT_FOUND_MESSAGE = "Producto no encontrado"

# Default number of search hits and top products.
DEFAULT_SEARCH_LIMIT = 20
