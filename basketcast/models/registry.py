"""Registry of saved models and their evaluation results."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from basketcast.config import validate_identifier
from basketcast.functions.literals import create_literal_df
from basketcast.sources import files
from basketcast.sources.tables import BatchTable
from basketcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRIAL_TABLE = "model_trials"

_TRIAL_SCHEMA = {
    "model": "string",
    "trial": "int",
    "as_of": "date",
    "label": "string",
    "tested_on": "string",
    "family": "string",
    "settings": "string",
    "features": "array<string>",
    "examples": "bigint",
    "positives": "bigint",
    "auc": "double",
    "log_loss": "double",
}


def _newest(version_dirs: Iterable[str]) -> int:
    return max((int(path.rsplit("/", 1)[1]) for path in version_dirs), default=0)
