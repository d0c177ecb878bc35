"""Readable names of model inputs, as shown beside a score."""

from __future__ import annotations

GROUP_NAMES = {"departement": "Département", "statut_matrimonial": "Statut matrimonial",
               "activite_principale": "Activité principale", "type_choc": "Type de choc"}

# Groups whose levels are answer codes, with the codebook variable that labels them.
CODED_GROUPS = {"departement": "departement", "statut_matrimonial": "q1_04"}


def _plain(name: str) -> str:
    return name.replace("_", " ").capitalize()


def group_name(group: str | None) -> str | None:
    return None if group is None else GROUP_NAMES.get(group, _plain(group))


def readable_name(term: str, group: str | None = None, level: str | None = None) -> str:
    """'group : level' for a dummy, else the input's name in plain writing."""
    if group is not None and level is not None:
        return f"{group_name(group)} : {_plain(level)}"
    return _plain(term)
