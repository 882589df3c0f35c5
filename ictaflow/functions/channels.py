"""Electrode name -> data type.

Codes: 0 intracranial EEG, 1 ECG, 2 EKG, 3 surface EEG. Matching is exact
and case-sensitive. ``ECG`` and ``EKG`` are the same in every dataset; in
``surf`` every other name is surface EEG; in ``inv`` only the names below are
surface EEG and everything else is intracranial (so ``FP1`` is intracranial).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Electrode names treated as surface EEG in the intracranial dataset.
INV_SURFACE_NAMES = ("N", "FP", "AF", "F", "FT", "FC", "A", "T", "C", "TP",
                     "CP", "P", "PO", "O", "I", "EMG", "EOG", "PHO")

KNOWN_DATASETS = ("inv", "surf")


def channel_type(electrode: Column, dataset: Column,
                 inv_surface_names=INV_SURFACE_NAMES) -> Column:
    """smallint data type, null for a dataset other than inv or surf."""
    names = list(inv_surface_names)
    return (
        F.when(~dataset.isin(*KNOWN_DATASETS) | dataset.isNull(), F.lit(None))
        .when(electrode == "ECG", F.lit(1))
        .when(electrode == "EKG", F.lit(2))
        .when(dataset == "surf", F.lit(3))
        .when(electrode.isin(*names), F.lit(3))
        .otherwise(F.lit(0))
    ).cast("smallint")
