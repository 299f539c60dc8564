"""Reference data used to clean records: branch registry, regions and menu."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.sources.csv_tables import read_csv, read_csv_by_header, with_line_number


@dataclass(frozen=True)
class ReferenceDataFolder:
    """A folder with ``branch_registry.csv``, ``state_regions.csv`` and ``menu_list.csv``.

    The menu may be a bare list of names, in which case the order of its lines counts.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.csv"

    def __contains__(self, name: str) -> bool:
        return name in schemas.REFERENCE_TABLES

    def __getitem__(self, name: str) -> DataFrame:
        if name != "menu_list":
            return read_csv(self.spark, self.path(name), schemas.REFERENCE_TABLES[name])
        menu_df = read_csv_by_header(self.spark, self.path(name), schemas.MENU_LIST)
        if "menu_pos" not in menu_df.columns:
            menu_df = with_line_number(menu_df, "menu_pos")
        return menu_df.select(schemas.MENU_LIST.names)
