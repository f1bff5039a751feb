"""Output locations for pipeline jobs."""

from dataclasses import dataclass
from typing import Self


@dataclass(frozen=True)
class Locations:
    """Base directories for the file archive, warehouse tables and CSV exports."""

    archive: str
    warehouse: str
    exports: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Return locations that are all subdirectories of ``root``."""
        return cls(f"{root}/archive", f"{root}/warehouse", f"{root}/exports")

    def table(self, layer: str, name: str) -> str:
        """Return the path of a table in the given warehouse layer."""
        return f"{self.warehouse}/{layer}/{name}"
