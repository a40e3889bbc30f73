"""Jobs that ingest raw study and clinic files."""

from kinoptic.plans.files.imports import import_clinics, import_studies

__all__ = [
    "import_clinics",
    "import_studies",
]
