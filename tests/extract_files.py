"""Three small CSV extracts and their expected load results. All names and contacts are fictitious."""

from datetime import date
from pathlib import Path

from meterlake.schema import CUSTOMERS, SUPPLIERS, TRANSACTIONS, Entity
from meterlake.sources.csv_files import delivery_folder
from tests.support import write_text

RUN_DATE = date(2025, 5, 9)

EXTRACT_LINES = {
    CUSTOMERS: [
        "1,josé PÉREZ,PÚBLICO,jose@x.co,573001234567",
        "2,sin correo,residencial,,3001234567",
        "3,mal teléfono,residencial,c@x.co,+573001234567",
    ],
    SUPPLIERS: ['7,"ÑU-SOL, s.a.s.",sierra añil', "8,sin región,"],
    TRANSACTIONS: [
        '10,1,7,2025-05-07 12:34:56,"12,5",MIL,Revisión',
        '11,1,8,07/05/2025,"1.234,5",,',
        "12,2,7,2025-05-08,1,1,",
    ],
}
EXPECTED_CLEANED_ROWS = {
    CUSTOMERS: [(1, "Jose Perez", "Publico", "jose@x.co", "3001234567")],
    SUPPLIERS: [(7, "Nu-sol, S.a.s.", "Sierra Anil")],
    TRANSACTIONS: [
        (10, 1, 7, date(2025, 5, 7), 12.5, 1000.0, "Revision"),
        (11, 1, 8, None, 0.0, 0.0, None),
        (12, 2, 7, date(2025, 5, 8), 1.0, 1.0, None),
    ],
}
EXPECTED_REPORT_ROWS = [
    (10, "Jose Perez", "Nu-sol, S.a.s.", date(2025, 5, 7), 12.5, 1000.0),
    (11, "Jose Perez", None, None, 0.0, 0.0),
]


def write_extract(folder: Path, entity: Entity, lines: list[str] | None = None) -> str:
    data_lines = EXTRACT_LINES[entity] if lines is None else lines
    return write_text(
        folder / f"{entity.extract}.csv", ",".join(entity.columns), *data_lines
    )


def write_delivery(
    landing_dir: Path,
    entity: Entity,
    delivery_date: date | str,
    lines: list[str] | None = None,
) -> None:
    write_extract(
        Path(delivery_folder(str(landing_dir / entity.extract), delivery_date)),
        entity,
        lines,
    )


def expected_curated_rows(entity: Entity, run_date: date = RUN_DATE) -> list[tuple]:
    """Return the rows that a single load should append to the curated table."""
    return [
        (*row, run_date, *run_date.isoformat().split("-"))
        for row in EXPECTED_CLEANED_ROWS[entity]
    ]
