"""License notices; all texts are made up for the tests."""

from __future__ import annotations

import pytest

from creditlens.llm import license_scan
from creditlens.llm.license_scan import License, find_notices


@pytest.mark.parametrize("text, names", [
    ("SPDX-License-Identifier: MIT", ["MIT"]),
    ("// SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
    ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
    ("The MIT License\n\nCopyright 2020", ["MIT"]),
    ("Licensed under CC BY-SA 3.0.", ["CC-BY-SA-3.0"]),
    ("Licensed under the GNU General Public License v3.0", ["GPL-3.0"]),
    ("Released under GPLv2.", ["GPL-2.0"]),
    ("Released under the BSD 3-Clause License.", ["BSD-3-Clause"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("Licensed under the MIT License or the Apache License, Version 2.0, at your option.", ["MIT", "Apache-2.0"]),
    ("This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
     " * the Free Software Foundation; either version 2 of the License, or", ["GPL-2.0"]),
    ("The MIT License is popular. The GNU General Public License is older.", []),
    ("It says what it is.\nLicensed under CC BY-NC 4.0.\nThe license of the parts differs.", ["CC-BY-NC-4.0"]),
    ("Licensed under CC BY-ND.", ["CC-BY-ND"]),
    ("Licensed under CC BY 9.0.", []),
    ("She was licensed in 1990 under pressure, with permission.", []),
])
def test_common_notices(text, names):
    assert [n["license"] for n in find_notices(text)] == names


def test_savings_choose_between_licenses_that_share_a_wording():
    shared = "Licensed under the House License"
    kinds = (License("house-a", (shared, "No warranty covers moving machinery")), License("house-b", (shared, "Pictures need separate consent from painters")))
    assert [n["license"] for n in find_notices(f"{shared}. Pictures need the consent from painters.", kinds)] == ["house-b"]
    assert [n["license"] for n in find_notices(f"{shared}. No warranty for moving machinery.", kinds)] == ["house-a"]


def test_only_licenses_that_save_are_compared(monkeypatch):
    monkeypatch.setattr(license_scan, "savings", lambda words, licenses: [0.0] * len(licenses))
    assert find_notices("Released under the MIT License.") == []


def test_every_notice_of_a_long_text_is_found():
    text = ("Licensed under CC BY 4.0. " + "license permission " * 40 + "\n") * 300
    found = find_notices(text)
    assert [text[n["start"]:n["end"]] for n in found] == ["Licensed under CC BY 4.0"] * 300
    assert all(a["end"] <= b["start"] for a, b in zip(found, found[1:]))
