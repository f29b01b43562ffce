"""Phrases and text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license excerpt. Templates in a ``family`` are similar, so only its best matches count."""

    label: str
    family: str
    text: str


# Phrases that identify a license on an exact match of consecutive words.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard notices and distinctive excerpts from the public license texts, by family and label.
_TEMPLATE_TEXTS = {
    "mit": {
        "mit": [
            "under the MIT License",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the Software), to deal in the Software "
            "without restriction",
        ],
    },
    "apache": {
        "apache-2": [
            "Apache License, Version 2",
            "SPDX-License-Identifier: Apache-2",
            "under the Apache 2.0 License",
        ],
    },
    "bsd": {
        "bsd": [
            "SPDX-License-Identifier: BSD",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ],
    },
    "isc": {
        "isc": [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ],
    },
    "gnu": {
        "gpl": ["GNU General Public License"],
        "gpl-2": [
            "GNU General Public License, version 2",
            "GNU General Public License as published by the Free Software Foundation, either "
            "version 2 of the License",
        ],
        "gpl-3": [
            "GNU General Public License, version 3",
            "GNU General Public License as published by the Free Software Foundation, either "
            "version 3 of the License",
        ],
        "lgpl": [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
        ],
        "agpl": ["GNU Affero General Public License"],
        "gfdl": ["GNU Free Documentation License"],
    },
    "mozilla": {
        "mpl-2": [
            "Mozilla Public License Version 2",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ],
    },
    "creative-commons": {
        "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
        "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
        "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
        "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    },
    "public-domain": {
        "cc0": ["CC0 1.0 Universal"],
        "unlicense": [
            "This is free and unencumbered software released into the public domain"
        ],
    },
    "reserved": {"all-rights-reserved": ["All rights reserved"]},
}

TEMPLATES = tuple(
    LicenseTemplate(label, family, text)
    for family, labels in _TEMPLATE_TEXTS.items()
    for label, texts in labels.items()
    for text in texts
)
