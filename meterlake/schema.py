"""Business table schemas. The Spanish names match the source system and the warehouse."""

from dataclasses import dataclass

RUN_DATE = "fecha_ejecucion"
DELIVERY_DATE = "fecha_entrega"

# Curated tables are partitioned by the zero-padded parts of the run date.
DAY_PARTITIONS = {"year": "string", "month": "string", "day": "string"}

ID_COLUMNS = ("transaccion_id", "cliente_id", "proveedor_id")
MEASURES = ("valor", "consumo_kwh")


@dataclass(frozen=True, eq=False)
class Entity:
    """A source system entity: its raw extract, curated table and schema.

    ``key`` is the business key. It is not unique, because every run appends the rows it received.
    ``attributes`` maps the non-key columns, in schema order, to their curated types.
    """

    extract: str
    table: str
    key: str
    attributes: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes]

    @property
    def references(self) -> list[str]:
        """Foreign key columns that reference other entities."""
        return [name for name in self.attributes if name in ID_COLUMNS]

    @property
    def extract_types(self) -> dict[str, str]:
        """Column types of the raw extract: IDs are integers and all other columns are strings."""
        return {
            name: "bigint" if name in ID_COLUMNS else "string" for name in self.columns
        }

    @property
    def curated_types(self) -> dict[str, str]:
        return {self.key: "bigint", **self.attributes, RUN_DATE: "date"}


CUSTOMERS = Entity(
    extract="clientes_ext",
    table="co_clientes",
    key="cliente_id",
    attributes={
        "nombre": "string",
        "tipo_cliente": "string",
        "email": "string",
        "telefono": "string",
    },
)
SUPPLIERS = Entity(
    extract="proveedores_ext",
    table="co_proveedores",
    key="proveedor_id",
    attributes={"nombre": "string", "region": "string"},
)
TRANSACTIONS = Entity(
    extract="transacciones_ext",
    table="co_transacciones",
    key="transaccion_id",
    attributes={
        "cliente_id": "bigint",
        "proveedor_id": "bigint",
        "fecha": "date",
        "valor": "float",
        "consumo_kwh": "float",
        "comentarios": "string",
    },
)

# Load order: master data is loaded before the transactions that reference it.
ENTITIES = (CUSTOMERS, SUPPLIERS, TRANSACTIONS)


def quoted(name: str) -> str:
    """Quote and escape a column or table name for safe use in SQL and ``col``."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: dict[str, str]) -> str:
    """Return a DDL schema string for the given column names and types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
