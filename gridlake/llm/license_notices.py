"""Notice templates for public licenses, and synthetic training paragraphs generated from them."""

import random
from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN = "unknown"

# Names commonly used to cite the licenses in each family.
_LICENSE_NAMES = {
    "MIT": ["MIT", "the MIT License", "an MIT-style license", "the Expat License"],
    "BSD": [
        "BSD",
        "the BSD License",
        "a BSD-style license",
        "the BSD 3-Clause",
        "the BSD 2-Clause",
    ],
    "Apache": [
        "Apache-2.0",
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache 2.0",
    ],
    "MPL": [
        "MPL",
        "the MPL",
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
    ],
    "GPL": [
        "GPL",
        "GPLv2",
        "GPLv3",
        "the GPL",
        "the GNU GPL",
        "the GNU General Public License",
    ],
    "LGPL": [
        "LGPL",
        "the LGPL",
        "the GNU LGPL",
        "the GNU Lesser General Public License",
    ],
    "AGPL": [
        "AGPL",
        "the AGPL",
        "the GNU AGPL",
        "the GNU Affero General Public License",
    ],
    "CC-BY": ["CC BY", "CC BY 4.0", "a Creative Commons Attribution"],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial",
        "a Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "public-domain": ["CC0", "CC0 1.0 Universal", "the Unlicense"],
}

# Format strings for citing a license by name.
_CITATION_FORMATS = [
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "Published under {}",
    "This work is licensed under {}",
    "Provided under the terms of {}",
    "Use of this source code is governed by {}",
    "SPDX-License-Identifier: {}",
]

# Distinctive sentences from the license texts and their standard headers.
_NOTICE_SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer",
    ],
    "Apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS',
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    **{
        family: [
            f"You can redistribute it and/or modify it under the terms of {_LICENSE_NAMES[family][-1]} as "
            "published by the Free Software Foundation",
            f"You should have received a copy of {_LICENSE_NAMES[family][-1]} along with this",
        ]
        for family in ("GPL", "LGPL", "AGPL")
    },
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "This work is in the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced",
    ],
}

# Synthetic sentences that share vocabulary with notices but do not grant or reserve any rights.
_HARD_NEGATIVES = [
    "She renewed her driving license at the general office",
    "The bar is licensed to serve the public under a new permit",
    "He was released under the terms of an agreement with the court",
    "The album was published under another name and distributed in 2.0 stereo",
    "Researchers at MIT released a version of the model",
    "Restart the Apache server after you modify this file",
    "The GNU tools are available on BSD and in the Mozilla build",
    "All seats are reserved, and civil rights groups met under the commons",
    "This creative work is subject to review by the foundation",
    "Send a copy by mail and cc the person in charge of the domain",
    "Version 3 of the software is free, and 4.0 shall be included with the source code",
    "The following conditions are required by law for any use of the above forms",
    "Copyright 2019 the authors and contributors",
    "See the documentation for a list of the files that are part of this project",
]


class Template(NamedTuple):
    """A reference notice text for a license ``family``."""

    family: str
    text: str


TEMPLATES = (
    *(
        Template(family, citation.format(name))
        for family, names in _LICENSE_NAMES.items()
        for name in names
        for citation in _CITATION_FORMATS
    ),
    *(
        Template(family, text)
        for family, texts in _NOTICE_SENTENCES.items()
        for text in texts
    ),
)


def generate_synthetic_paragraphs(
    per_family: int = 200, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield synthetic ``(paragraph, family)`` training examples.

    Positives are notices augmented with word dropout and surrounding filler text. Each is followed
    by a hard negative labeled ``unknown``.
    """
    rng = random.Random(seed)
    filler_words = " ".join(_HARD_NEGATIVES).split()

    def sample_filler() -> str:
        random_words = " ".join(rng.choices(filler_words, k=rng.choice([1, 3, 8, 30])))
        return rng.choice([random_words, rng.choice(_HARD_NEGATIVES)])

    def add_noise(text: str) -> str:
        words = text.split()
        kept_words = (
            words
            if len(words) < 12
            else [word for word in words if rng.random() > 0.05]
        )
        prefix, suffix = (
            sample_filler() if rng.random() < 0.3 else "" for _ in range(2)
        )
        return f"{prefix} {' '.join(kept_words)}. {suffix}".strip()

    for family in dict.fromkeys(template.family for template in TEMPLATES):
        notices = [template.text for template in TEMPLATES if template.family == family]
        for i in range(per_family):
            choices = _NOTICE_SENTENCES.get(family, notices) if i % 4 == 0 else notices
            yield add_noise(rng.choice(choices)), family
            yield ". ".join(sample_filler() for _ in range(rng.randint(1, 3))), UNKNOWN
