"""Loads with the write that each makes to its target, alone or together for a whole warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.times import ntz
from campuslake.plans import crm, forms, notes, propensity
from campuslake.sources.sinks import Target, Version
from campuslake.sources.tables import scan_tables


def refresh_contacts(contacts: DataFrame, target: Target) -> Version:
    """Replace the current CRM's contacts; rows that other systems put in stay."""
    return target.replace(crm.contacts_load(contacts), F.col("x") == -1)


def refresh_leads(deals: DataFrame, contacts: DataFrame, stages: DataFrame, target: Target, since: dt.datetime = crm.LEADS_SINCE) -> Version:
    """Replace the leads created from ``since`` on."""
    return target.replace(crm.leads_load(deals, contacts, stages, since), F.col("date_created") >= ntz(since))


def refresh_tasks(tasks: DataFrame, deals: DataFrame, stages: DataFrame, target: Target, since: dt.datetime = crm.LEADS_SINCE) -> Version:
    """Replace the tasks created from ``since`` on."""
    return target.replace(crm.tasks_load(tasks, deals, stages, since), F.col("created_at") >= ntz(since))


def refresh_stages(stages: DataFrame, target: Target) -> Version:
    """Replace the current CRM's pipelines and stages."""
    return target.replace(crm.crm_stages_load(stages), F.col("crm") == "hs")


def append_notes(source: DataFrame, target: Target, now: int) -> Version:
    """Append the notes created since the target's mark and before ``now``, in epoch seconds.

    A run is known by its ``now``: repeated, it adds nothing.
    """
    return target.append(notes.notes_after_mark(source, target.high_water_mark("updated_at", upper=now), now), f"notes before {now}")


def merge_notes(source: DataFrame, target: Target) -> Version:
    """Merge landed note versions into a table of the newest version of each note."""
    return target.upsert(source.select(*notes.NOTE_COLUMNS), ["id"], ["updated_at"])


def append_form_leads(rows: DataFrame, target: Target, quarantine: Target, load: str) -> Version:
    """Append sign-ups newer than the target's; those whose time can't be read make up ``quarantine``.

    ``load`` names the landed sheets, such as their date. Sheets land in full, so the quarantine holds what is unreadable now: rows
    that were corrected leave it.
    """
    loaded, unread = forms.form_leads_after_mark(rows, target.high_water_mark("sent"))
    quarantine.overwrite(unread)
    return target.append(loaded, load)


def score_deals(deals: DataFrame, target: Target, quality: Target) -> Version:
    """Write every deal's chance of being won, and to ``quality`` how well the model did on the deals held out."""
    version = target.overwrite(propensity.lead_win_propensity(deals))
    quality.overwrite(propensity.propensity_quality(target.rows(version), deals))
    return version


def refresh_warehouse(tables: dict[str, DataFrame], folder: str, now: int) -> DataFrame:
    """Run the CRM loads over raw ``tables`` (crm_contacts, crm_deals, crm_stages, crm_tasks, crm_notes) and count what changed.

    Targets are the folders contacts, leads, tasks, stages and notes under ``folder``. Each is replaced in one step, so a run that
    stops leaves every target wholly old or wholly new, and can be repeated. Returns a row per target.
    """
    spark: SparkSession = tables["crm_deals"].sparkSession
    contacts, deals, stages = tables["crm_contacts"], tables["crm_deals"], tables["crm_stages"]
    loads = {
        "contacts": lambda target: refresh_contacts(contacts, target),
        "leads": lambda target: refresh_leads(deals, contacts, stages, target),
        "tasks": lambda target: refresh_tasks(tables["crm_tasks"], deals, stages, target),
        "stages": lambda target: refresh_stages(stages, target),
        "notes": lambda target: append_notes(tables["crm_notes"], target, now),
    }
    reports = []
    for name, load in loads.items():
        target = Target(spark, f"{folder.rstrip('/')}/{name}")
        before = target.version()
        reports.append(target.changes(before, load(target)).select(F.lit(name).alias("table_name"), "rows_before", "removed", "added", "rows_after"))
    return reduce(DataFrame.unionByName, reports)


def _load(refresh: Callable[..., Version], *names: str) -> Callable[[SparkSession, str, str, int], Version]:
    return lambda spark, root, path, now: refresh(*scan_tables(spark, root, *names), Target(spark, path))


# each reads the raw tables under a folder and changes the target at a path; the last argument is the time of the run in epoch seconds
LOADS: dict[str, Callable[[SparkSession, str, str, int], Version]] = {
    "contacts_load": _load(refresh_contacts, "crm_contacts"),
    "leads_load": _load(refresh_leads, "crm_deals", "crm_contacts", "crm_stages"),
    "tasks_load": _load(refresh_tasks, "crm_tasks", "crm_deals", "crm_stages"),
    "crm_stages_load": _load(refresh_stages, "crm_stages"),
    "notes_latest_versions": _load(merge_notes, "crm_notes"),
    "notes_incremental_load": lambda spark, root, path, now: append_notes(*scan_tables(spark, root, "crm_notes"), Target(spark, path), now),
    "form_leads_load": lambda spark, root, path, now: append_form_leads(
        *scan_tables(spark, root, "form_rows"), Target(spark, path), Target(spark, f"{path.rstrip('/')}-quarantine"), f"forms at {now}"),
    "lead_win_propensity": lambda spark, root, path, now: score_deals(
        *scan_tables(spark, root, "crm_deals"), Target(spark, path), Target(spark, f"{path.rstrip('/')}-quality")),
}
