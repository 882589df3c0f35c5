"""Keys taken from archive paths, as column expressions.

Archive layout::

    /archive/<root>/pat_<N>/seizure_list
    /archive/<root>/pat_<N>/adm_<A>/rec_<B>/<stem>.head | .data

A root names a dataset; the patient id is the integer of the ``pat_`` folder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive root folder -> dataset name. Matching is exact and case-sensitive.
DATASET_ROOTS = {"inv": "inv", "surf30": "surf"}

PATIENT_FOLDER_RE = r"^(/archive/([^/]+)/pat_([0-9]+))/"
HEADER_PATH_RE = r"^/archive/([^/]+)/pat_([0-9]+)/adm_[^/]+/rec_[^/]+/[^/]+\.head$"
DATA_PATH_RE = r"^/archive/([^/]+)/pat_([0-9]+)/adm_[^/]+/rec_[^/]+/[^/]+\.data$"
LIST_PATIENT_RE = r"/pat_([0-9]+)/"


def archive_root(path: Column) -> Column:
    """Root folder below /archive, or null for paths outside the archive."""
    return F.when(path.startswith("/archive/"),
                  F.regexp_extract(path, r"^/archive/([^/]+)/", 1))


def dataset_of_root(root: Column, roots: dict[str, str] | None = None) -> Column:
    """Dataset name of an archive root, null for an unknown root."""
    roots = roots or DATASET_ROOTS
    expr = None
    for folder, name in roots.items():
        expr = (F.when(root == folder, F.lit(name)) if expr is None
                else expr.when(root == folder, F.lit(name)))
    return expr


def patient_folder(path: Column) -> Column:
    """``/archive/<root>/pat_<N>`` prefix of a path, or null."""
    return F.when(path.rlike(PATIENT_FOLDER_RE),
                  F.regexp_extract(path, PATIENT_FOLDER_RE, 1))


def folder_patient_id(path: Column) -> Column:
    """N of the ``/archive/<root>/pat_<N>/`` folder, as int (null if none)."""
    return F.when(path.rlike(PATIENT_FOLDER_RE),
                  F.regexp_extract(path, PATIENT_FOLDER_RE, 3).try_cast("int"))


def list_patient_id(path: Column) -> Column:
    """N of the first ``/pat_<N>/`` folder anywhere in a path (int or null)."""
    return F.when(path.rlike(LIST_PATIENT_RE),
                  F.regexp_extract(path, LIST_PATIENT_RE, 1).try_cast("int"))


def recording_id_of(path: Column) -> Column:
    """Path without the leading ``/archive/`` and the ``.head``/``.data`` suffix."""
    return F.regexp_replace(F.regexp_replace(path, r"^/archive/", ""),
                            r"\.(head|data)$", "")


def data_path_of_header(path: Column) -> Column:
    return F.regexp_replace(path, r"\.head$", ".data")
