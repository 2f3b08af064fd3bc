"""Templates for common licence notices."""

from __future__ import annotations

# Common names for each public licence family.
_LICENSE_NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "the Expat License"],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache-2.0",
    ],
    "BSD": ["the BSD 3-Clause License", "the BSD 2-Clause License", "the BSD License"],
    "GPL": ["the GNU General Public License", "the GNU GPL", "GPLv2", "GPLv3"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL"],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL"],
    "MPL": ["the Mozilla Public License", "MPL-2.0"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": ["CC BY-SA", "a Creative Commons Attribution-ShareAlike License"],
    "CC-BY-ND": ["CC BY-ND", "a Creative Commons Attribution-NoDerivatives License"],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial License",
    ],
    "public-domain": ["CC0 1.0 Universal", "the Unlicense"],
}

# Common prefixes and optional version suffixes for a licence name.
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "Under the terms of",
]
VERSIONS = ["", "", "version 2", "version 3", "2.0", "3.0", "4.0", "4.0 International"]

# SPDX identifiers by licence family.
_SPDX_IDENTIFIERS = {
    "MIT": ["MIT"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "GPL": ["GPL-2.0", "GPL-3.0"],
    "LGPL": ["LGPL-2.1", "LGPL-3.0"],
    "AGPL": ["AGPL-3.0"],
    "MPL": ["MPL-2.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}

# Standard sentences that state terms without naming the licence.
_NOTICE_SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ],
}

# Negative examples that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = [
    "A driving license is required under the law.",
    "The restaurant is licensed to sell wine.",
    "The prisoner was released under supervision.",
    "The film was released under a different title.",
    "Food was distributed under the terms of the agreement.",
    "Grants are available under the new scheme.",
    "They studied at MIT for a year.",
    "The Apache server was updated to version 2.0.",
    "The museum is open to the general public.",
    "All seats are reserved, and all rights of way stay open.",
    "Creative writing was discussed in the House of Commons.",
    "The domain of this work is public health.",
    "GNU tools and Mozilla software run on BSD systems.",
    "Permission to copy this file was granted by the author.",
]


def build_license_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as ``(licence family, notice text)`` pairs."""
    name_templates = [
        (family, f"{prefix} {name}")
        for family, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ]
    spdx_templates = [
        (family, f"SPDX-License-Identifier: {identifier}")
        for family, identifiers in _SPDX_IDENTIFIERS.items()
        for identifier in identifiers
    ]
    sentence_templates = [
        (family, text) for family, texts in _NOTICE_SENTENCES.items() for text in texts
    ]
    return name_templates + spdx_templates + sentence_templates
