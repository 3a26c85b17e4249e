"""Full refresh of dimension tables from their exports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.operators.dimensions import CONFORM_FUNCTIONS
from switchtally.operators.profiles import CustomerDimensions, Profiles
from switchtally.sources.exports import EXPORT_FILES, read_export
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import DIMENSIONS, Table

_PROFILE = """id_client string, contract string, email string, client_type string, name string,
    phones array<string>, id_plan bigint, plan_name string, plan_description string"""

# The two tables backing ``Profiles``. Lookups are precomputed so readers need only one narrow join.
PROFILE_TABLES = (
    Table(
        "state",
        "line_profiles",
        f"id_on_psx bigint, {_PROFILE}",
        sort_by=("id_on_psx",),
        rebalance=False,
    ),
    Table("state", "fallback_profile", _PROFILE, rebalance=False),
)


def replace_dimensions(warehouse: Warehouse, exports: Mapping[str, DataFrame]) -> None:
    """Conform each export, add the load timestamp and overwrite its dimension table.

    Readers see the old data until all new data is written. The profiles joined by the session view
    are rebuilt in the same load, so all historical sessions show the new values without rewriting
    any facts.
    """
    conformed = {
        name: DIMENSIONS[name].conform(_with_loaded_at(CONFORM_FUNCTIONS[name](df)))
        for name, df in exports.items()
    }

    def write_dimensions(load: Load) -> None:
        outputs = {DIMENSIONS[name]: df for name, df in conformed.items()}
        if conformed.keys() & CustomerDimensions._fields:
            latest_dfs = (
                (
                    conformed[name]
                    if name in conformed
                    else warehouse.read(DIMENSIONS[name])
                )
                for name in CustomerDimensions._fields
            )
            outputs.update(
                zip(PROFILE_TABLES, Profiles.of(CustomerDimensions(*latest_dfs)))
            )
        load.write(outputs)
        for table in outputs:
            load.replace(table)

    with warehouse.turn("dimensions"):
        Load.anew(warehouse, "export", write_dimensions)


def _with_loaded_at(df: DataFrame) -> DataFrame:
    return df.withColumn("loaded_at", F.current_timestamp())


def load_exports(
    warehouse: Warehouse,
    export_folder: str,
    names: Iterable[str] = tuple(DIMENSIONS),
    plans_as_array: bool = False,
) -> None:
    """Replace some or all dimensions from the billing system's export folder.

    Set ``plans_as_array`` if the plan export is one JSON array rather than one object per line.
    """

    def read_dimension_export(name: str) -> DataFrame:
        options = {"multi_line": plans_as_array} if name == "tariff_plans" else {}
        path = f"{export_folder}/{EXPORT_FILES[name]}"
        return read_export(warehouse.spark, name, path, **options)

    replace_dimensions(warehouse, {name: read_dimension_export(name) for name in names})


def read_customers(warehouse: Warehouse) -> CustomerDimensions:
    """Read the current customer dimensions for use in lookups."""
    return CustomerDimensions(
        *(warehouse.read(DIMENSIONS[name]) for name in CustomerDimensions._fields)
    )


def read_profiles(warehouse: Warehouse) -> Profiles:
    """Read the profiles precomputed during the last dimension refresh."""
    return Profiles(*map(warehouse.read, PROFILE_TABLES))
