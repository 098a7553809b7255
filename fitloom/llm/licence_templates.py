"""Standard notices and texts of widely used licences, keyed by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A reference text for one form of a licence's notice."""

    licence: str
    category: str
    text: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Each licence's category, followed by the names used for it in one-line notices.
_LICENCE_NAMES = {
    "CC0-1.0": (
        "public_domain",
        "CC0 1.0 Universal",
        "the Creative Commons CC0 1.0 Public Domain Dedication",
    ),
    "Unlicense": ("public_domain", "the terms of the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, Version 2.0"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "GFDL-1.3": ("copyleft", "the GNU Free Documentation License, Version 1.3"),
    ALL_RIGHTS_RESERVED: ("proprietary",),
}
# Creative Commons licences: the category and title of each variant, and the scope label of each version.
_CC_VARIANTS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no_derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non_commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non_commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non_commercial", "Attribution-NonCommercial-NoDerivatives"),
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
_GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_NO_ENDORSEMENT_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_GNU_NOTICE_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option)
any later version."""

# The standard notice that each licence asks covered works to include.
_LICENCE_TEXTS = {
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(_NO_ENDORSEMENT_CLAUSE),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "LGPL-2.1": _GNU_NOTICE_TEMPLATE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE_TEMPLATE.format("Lesser General", "3"),
    "GPL-2.0": _GNU_NOTICE_TEMPLATE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE_TEMPLATE.format("General", "3"),
    "AGPL-3.0": _GNU_NOTICE_TEMPLATE.format("Affero General", "3"),
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}
# The title lines of the full licence texts.
_LICENCE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
}


def build_default_templates() -> list[LicenceTemplate]:
    """Build templates for each licence's one-line notices, SPDX tag, standard notice and title."""
    templates = []
    for licence, (category, *names) in (_LICENCE_NAMES | _build_cc_names()).items():
        texts = [f"{grant} {name}" for name in names for grant in _GRANT_PHRASES] + [
            f"SPDX-License-Identifier: {licence}"
        ]
        texts += [
            lookup[licence]
            for lookup in (_LICENCE_TEXTS, _LICENCE_TITLES)
            if licence in lookup
        ]
        templates += [LicenceTemplate(licence, category, text) for text in texts]
    return templates


def _build_cc_names() -> dict[str, tuple[str, ...]]:
    names = {}
    for code, (category, title) in _CC_VARIANTS.items():
        for version, scope in _CC_VERSIONS.items():
            versioned_title = (
                title
                if version == "4.0"
                else title.replace("NoDerivatives", "NoDerivs")
            )
            long_name = (
                f"a Creative Commons {versioned_title} {version} {scope} License"
            )
            names[f"CC-{code}-{version}"] = category, f"CC {code} {version}", long_name
    return names
