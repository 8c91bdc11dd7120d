"""Text templates for detecting common licences, keyed by SPDX identifier."""

from __future__ import annotations

from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNRECOGNISED_LICENSE = "NOASSERTION"

# Prefilter: every template below contains one of these when lower-cased, so passages without any are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "rights reserved",
    "permission",
    "redistribution",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

# The names used to refer to each licence in notices.
_LICENSE_ALIASES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL v3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL v3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL v3"),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"),
    "CC-BY-4.0": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "CC BY-NC-ND 4.0",
    ),
    "Unlicense": ("Unlicense",),
}
BARE_LICENSE_NAMES = frozenset(
    alias for aliases in _LICENSE_ALIASES.values() for alias in aliases
)
_NOTICE_TEMPLATES = (
    "{}",
    "Under {}",
    "Governed by {}",
    "Licensed under {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "Distributed under the terms of the {}",
)

# Key clauses of each licence, and the standard file headers they recommend.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
    indirect, incidental, special, exemplary, or consequential damages."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
    published by the Free Software Foundation, either {} of the License, or (at your option) any later version."""
_LICENSE_PASSAGES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}
_AFFERO_CLAUSE = """Remote Network Interaction. Notwithstanding any other provision of this License, if you modify the
    Program, your modified version must prominently offer all users interacting with it remotely through a computer
    network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your
    version by providing access to the Corresponding Source from a network server at no charge, through some standard
    or customary means of facilitating copying of software."""


def load_full_texts() -> dict[str, str]:
    """Load the full licence texts, including older versions so they are not misidentified as newer ones.

    The AGPL shares the GPL's terms, so it is approximated by renaming the GPL text and appending the Affero clause.
    """
    texts_dir = files(__package__).joinpath("license_texts")
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in texts_dir.iterdir()
    }
    return texts | {
        "AGPL-3.0": texts["GPL-3.0"].replace("GNU General", "GNU Affero General")
        + _AFFERO_CLAUSE
    }


def build_standard_templates() -> list[tuple[str, str]]:
    """Build (licence id, template) pairs from full texts, key clauses, file headers, SPDX tags and short notices."""
    templates = [*sorted(load_full_texts().items()), *_LICENSE_PASSAGES.items()]
    for license_id, aliases in _LICENSE_ALIASES.items():
        templates.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        templates += [
            (license_id, notice.format(alias))
            for alias in aliases
            for notice in _NOTICE_TEMPLATES
        ]
        if "GPL" in license_id:
            templates.append((license_id, _GNU_HEADER.format(*aliases[0].split(", "))))
    return templates
