"""License notice templates, and the word lists used to match text against them."""

from __future__ import annotations

# Every template contains at least one of these words, and only text near one is scanned.
CUE_WORDS = frozenset(
    "license licensed copyright rights permission redistribution domain commons cc gpl".split()
)

# Adding or removing one of these words, or a number, changes the license or invalidates the notice.
NEGATIONS = frozenset("not no never neither nor".split())
QUALIFIERS = frozenset(
    "non nc nd sa commercial noncommercial noderivatives sharealike".split()
    + "lesser library affero only".split()
)

# Stop words removed from both templates and input texts.
ARTICLES = frozenset(["a", "an", "the"])

# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "https": "http",
    "noderivs": "noderivatives",
}

# This tag is followed by an SPDX license expression on the same line.
SPDX_TAG = "SPDX-License-Identifier:"

# Creative Commons license conditions, their combinations, and the license versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# License names as they appear in one-line notices, such as "released under ...".
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
} | {
    f"CC-{kind}-{version}": [
        f"CC {kind} {version}",
        f"Creative Commons {'-'.join(map(_CC_CONDITIONS.get, kind.split('-')))} {version}",
    ]
    for kind in _CC_KINDS
    for version in _CC_VERSIONS
}

# The grants and conditions of common licenses, excluding their warranty disclaimers.
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""
_GNU_GRANT = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at
    your option) any later version."""
GRANTS = {
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.""",
    "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT}
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
    "Apache-2.0": """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License.""",
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "GPL-2.0": _GNU_GRANT.format("General", "2"),
    "GPL-3.0": _GNU_GRANT.format("General", "3"),
    "LGPL-2.1": _GNU_GRANT.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_GRANT.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "All-Rights-Reserved": "All rights reserved.",
}

# ``(license, template_text)`` pairs. A license can have several templates.
TEMPLATES = (
    *GRANTS.items(),
    *(
        (license, f"{prefix} {name}")
        for license, names in LICENSE_NAMES.items()
        for name in names
        for prefix in ("under", "under the terms of")
    ),
)
