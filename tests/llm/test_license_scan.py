import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from podiumcast.llm import reports
from podiumcast.llm.license_rules import SIGNATURES, VERSION
from tests.llm import brute_force

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1 or later": ["lgpl-2.1-or-later"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2 of the "
    "License, or (at your option) any later version.": ["gpl-2-or-later"],
    "SPDX-License-Identifier: AGPL-3.0-only": ["agpl-3"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2",
        "llvm-exception",
    ],
    "Dual: GPLv2 / MPL 2.0": ["gpl-2", "mpl-2"],
    "CC BY-SA 3.0": ["cc-by-sa-3"],
    "https://creativecommons.org/licenses/by-nd/2.5/": ["cc-by-nd-2.5"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa-4"],
    "Creative Commons Attribution - Pas d’Utilisation Commerciale 4.0": ["cc-by-nc-4"],
    "Creative Commons Namensnennung - Nicht-kommerziell - Keine Bearbeitungen 4.0": [
        "cc-by-nc-nd-4"
    ],
    "Creative Commons Atribución-CompartirIgual 3.0": ["cc-by-sa-3"],
    "NetHack General Public License": ["ngpl"],
    "Non-Profit Open Software License 3.0": ["nposl-3"],
    "https://www.gnu.org/licenses/gpl-3.0.html": ["gpl-3"],
    "In place of a legal notice, here is a blessing": ["blessing"],
    "Все права защищены. Reprinted with permission.": [
        "all-rights-reserved",
        "by-permission",
    ],
    "CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd-4"],
    "Permission is hereby granted,\n * free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "under the 3-Clause BSD License": ["bsd-3-clause"],
    "Eclipse Public License - v 2.0": ["epl-2"],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "Ein Mann mit Hut, an Apache helicopter, and the general public with a driving license": [],
}


def test_over_300_unique_rules_and_keyword_prefilter_misses_no_match():
    assert (
        len({(rule.pattern, rule.pinned) for rule in SIGNATURES})
        == len(SIGNATURES)
        > 300
    )
    normalized = " ".join(
        word for notice in NOTICES for word in brute_force.plain_words(notice.lower())
    )
    for rule in SIGNATURES:
        assert rule.keyword in rule.pattern
        assert all(
            rule.keyword in match.split()
            for match in re.findall(rf"\b(?:{rule.pattern})\b", normalized)
        )


@settings(
    max_examples=1500,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.sampled_from([rule for rule in SIGNATURES if rule.priority != VERSION]),
    st.data(),
)
def test_every_pattern_match_contains_rule_keyword(rule, data):
    assert rule.keyword in data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(
        " "
    )


def test_scan_plan_has_no_python_udfs_or_joins_and_tokenizes_once(spark, small, capsys):
    reports.license_labels(spark, small).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Pandas|Arrow|Join", plan)
        and plan.count("regexp_extract_all(lower(") == 1
    )
