"""Synthetic training data for the licence classifier, and the templates that confirm its predictions.

Examples are generated by filling sentence templates with licence names. The same names appear in grants, mentions and
denials, so a name alone identifies the family but never implies a grant. Every fifth sentence template is held out,
along with all of its examples.
"""

import random
import re
from collections.abc import Iterator, Sequence
from itertools import chain, product
from typing import NamedTuple

# Full licence names by family.
NAMES = {
    "agpl": ("GNU Affero General Public License",),
    "apache": ("Apache License", "Apache 2.0 license", "Apache Software License"),
    "boost": ("Boost Software License", "Boost license"),
    "bsd": (
        "BSD License",
        "BSD 3-Clause License",
        "2-clause BSD licence",
        "BSD-style license",
    ),
    "cc-by": (
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial License",
        "Attribution-NonCommercial-ShareAlike",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives License",
        "Attribution-NoDerivatives",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike License",
        "Attribution-ShareAlike",
    ),
    "epl": ("Eclipse Public License",),
    "gpl": ("GNU General Public License", "GNU General Public Licence"),
    "isc": ("ISC License",),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License"),
    "mit": ("MIT License", "MIT licence", "MIT-style license", "Expat License"),
    "mpl": ("Mozilla Public License",),
    "public-domain": ("Creative Commons Zero",),
    "zlib": ("zlib License", "zlib/libpng license"),
}

# Short identifiers by family, mostly from the SPDX licence list.
IDENTIFIERS = {
    "agpl": ("AGPL", "AGPLv3"),
    "apache": ("Apache",),
    "boost": ("BSL",),
    "bsd": ("BSD", "BSD-3-Clause"),
    "cc-by": ("CC BY",),
    "cc-by-nc": ("CC BY-NC", "CC BY-NC-SA", "CC BY-NC-ND"),
    "cc-by-nd": ("CC BY-ND",),
    "cc-by-sa": ("CC BY-SA",),
    "epl": ("EPL",),
    "gpl": ("GPL", "GNU GPL", "GPLv2", "GPLv3"),
    "isc": ("ISC",),
    "lgpl": ("LGPL", "GNU LGPL", "LGPLv2", "LGPLv3"),
    "mit": ("MIT",),
    "mpl": ("MPL",),
    "public-domain": ("CC0", "Unlicense"),
    "zlib": ("zlib",),
}

# Identifiers that are also common words. They confirm a family only when one of the cue words is also present.
AMBIGUOUS_WORDS = ("mit",)
CUES = ("license", "licence", "licensed", "licenced", "under", "terms")

# Licences outside the families above.
UNLISTED_NAMES = (
    "Artistic License",
    "Open Font License",
    "licence of our own",
    "Open Database License",
    "license",
)
VERSIONS = (
    " 1.0",
    " 2.0",
    "-2.1",
    " 3.0",
    " 4.0",
    " 4.0 International",
    " v2",
    ", version 3",
    "-3.0-or-later",
)

# Excerpts from licence texts and notices by family. These do not necessarily name the licence.
NOTICES = {
    "boost": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
        "Proprietary and confidential",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "placed in the public domain",
        "released into the public domain",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
    ),
}

# Sentence templates that grant a licence. {work} is a placeholder for a subject and its verb.
GRANTS = (
    "{work} licensed under {}|{work} released under {}|{work} distributed under {}|{work} available under {}|"
    "{work} put out under {}|License: {}|SPDX-License-Identifier: {}|{work} {}-licensed|{work} published under {}|"
    "We hand these tools over under {}|{work} provided under the terms of {}|{work} covered by {}|Licence - {}|"
    "Use of this source code is governed by {}|Reuse is allowed on the terms of {}|{work} shared under {}|"
    "This Source Code Form is subject to the terms of {}|{work} offered to you under {}|{work} licenced as {}|"
    "{work} supplied subject to {}|You can redistribute it and/or modify it under the terms of {}|Under {}|"
    "We release the code under {}|{} applies to all files in this repository|The author licenses it to you under {}|"
    "You may copy and use it according to {}|{work} open source under {}|{work} made available pursuant to {}|"
    "This project uses {}|Feel free to adapt it as permitted by {}|{work} {} licensed|This package comes with {}|"
    "{work} licensed with {}|@license {}|Terms of use: {}|Contributions are accepted under {}|{work} under {}|"
    "Permission is granted to copy this document under {}|{work} dual-licensed under {}|{work} relicensed under {}"
).split("|")

# Synthetic sentences that mention a licence without granting it.
MENTIONS = (
    "{} is a popular choice among developers|The article explains {} in plain words|What does {} say about patents|"
    "{} was written many years ago|Few people have ever read {}|The court examined {} at length|I prefer {}|"
    "Critics argue that {} is too strict|How does {} differ from others|Our seminar will discuss {} next week|"
    "The history of {} is long|She gave a talk about {}|{} requires attribution and allows commercial use|"
    "They were accused of violating {}|Lawyers disagree on whether {} is enforceable|Should we switch to {}|"
    "Is it compatible with {}|A comparison between {} and its rivals|He asked a question concerning {}|"
    "There are many myths surrounding {}|Many companies avoid {} for legal reasons|{} has been translated often|"
    "If a library were released under {}, could we link it|Licenses such as {} are called permissive|"
    "Why would anyone publish under {}|The students studied {} with their teacher|The abbreviation {} stands for it|"
    "Room {} is on the left|{} appears in the table below|The survey found that {} lost ground|We talked of {}|"
    "About half of all projects choose {}|{} announced its results|Read more on {} in our blog|Nobody mentioned {}|"
    "They are considering {} but have not decided|An essay on {}|Gate {} was closed|It is shorter than {}"
).split("|")
DENIALS = (
    "{work} not licensed under {}|{work} not available under {}|{work} no longer distributed under {}|"
    "{work} never published under {}|{work} not offered under {}|{} does not apply to these files|"
    "{work} not covered by {}|The images aren't provided under {}|We cannot release the code under {}|"
    "The logo isn't shared under {}|{work} not {} licensed|{work} excluded from {}|{work} not under {}|"
    "Nothing here is licensed under {}|{work} no longer subject to {}|We do not use {}|{work} exempt from {}|"
    "None of the data is released under {}|It is neither free nor available under {}|It will never be under {}|"
    "You may not redistribute it under {}|They refused to license it under {}|{work} not yet released under {}"
).split("|")

SUBJECTS = (
    "|||This work is|This project is|The code is|All content is|This file is|The library is|Text is|The data are|"
    "This software is|These photos are|It was|This program is free software and"
).split("|")
CONJUNCTIONS = (" or ", " and ", " or, at your option, ", "/", " or under ")

# Context that can be added before or after any of these sentences without changing its label.
PREFIXES = (
    "Copyright (c) 2020 the authors.|Copyright Example Inc. and contributors.|A small tool for parsing dates.|Note:|"
    "Written by a group at MIT during one summer.|Ein Werkzeug mit vielen Funktionen.|It runs on an Apache server.|"
    "The MIT campus hosts the mirror.|MIT students made it.|The BSD port is maintained here.|Thanks to the MIT staff.|"
    "Apache volunteers helped."
).split("|")
SUFFIXES = (
    "as published by the Free Software Foundation, or (at your option) any later version|- see the file LICENSE|"
    "; you may not use this file except in compliance with the License|unless otherwise noted|since last year|"
    ". There is no warranty.|that can be found in the accompanying file|. See COPYING for details."
).split("|")

# Synthetic sentences that share vocabulary with notices but do not name a licence.
HARD_NEGATIVES = (
    "You need a license to drive on public roads|The general public was not told|She studied under a professor at MIT|"
    "The Apache server runs under heavy load|All seats are reserved for members with voting rights|"
    "Human rights groups were granted permission to visit|A creative use of the commons|The eclipse drew a crowd|"
    "Mozilla released version 3 of its browser|BSD and GNU tools differ in their options|Please cc me by Friday|"
    "The domain is public and free of charge|The attribution of the painting is under review|He is a licensed pilot|"
    "Any person may obtain a copy of the documentation|The prisoner was released under guard|The table is reserved|"
    "Food was distributed under supervision|Grants are available under the new law|The hill is covered by snow|"
    "The novel was published under a pen name|Prices are subject to change|Data is compressed with zlib|"
    "It was done under the terms of the treaty|Her licence expired in May|The news gave sales a boost|"
    "All of these rights matter|The project is open source|This file is large|The software is provided by a vendor"
).split("|")

# "x" represents an out-of-vocabulary word. Some identifiers are also common words, such as the German "mit".
_NOISE = ("x", "x", "x mit x", "mit x", "x boost x")
# Templates with a name among out-of-vocabulary words, mapped to whether they count as a grant.
_MINIMAL_TEMPLATES = {
    "x under {}": True,
    "x under {} x": True,
    "x {}": False,
    "{} x": False,
    "x {} x": False,
}
_SHORT_GRANTS = (
    "Licensed under {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "{} licensed",
)
_RELATED_FAMILIES = (
    {"agpl", "gpl", "lgpl"},
    {"cc-by", "cc-by-nc", "cc-by-nd", "cc-by-sa"},
    {"apache", "bsd", "mit"},
)
_PROTECTED_WORDS = (
    "under licensed not no never nothing none neither nor cannot refused if".split()
)
_NUM_TEMPLATE_FILLS = 28
_NUM_VARIANTS = 8


class Example(NamedTuple):
    """A paragraph labelled with whether it is a licence notice and which families it grants."""

    body: str
    notice: bool
    families: Sequence[str]
    held_out: bool


def templates() -> list[tuple[str, str]]:
    """Return a ``(family, text)`` pair for every name, identifier and excerpt that confirms a family."""
    return [
        (family, text)
        for table in (NAMES, IDENTIFIERS, NOTICES)
        for family in table
        for text in table[family]
    ]


def all_names() -> str:
    """Return all licence names and versions as one lowercase string, with generic words removed."""
    names = " ".join(chain(VERSIONS, *NAMES.values(), *IDENTIFIERS.values())).lower()
    return re.sub(r"licen[cs]e\b(?<!unlicense)|software|library", "", names)


def generate_examples() -> Iterator[Example]:
    """Generate a deterministic set of a few thousand labelled examples."""
    rng = random.Random(0)

    def maybe_choose(choices: Sequence[str], probability: float) -> str:
        return rng.choice(choices) if rng.random() < probability else ""

    def add_context(sentence: str) -> str:
        return f"{maybe_choose(_NOISE, 0.25)} {maybe_choose(PREFIXES, 0.25)} {sentence} {maybe_choose(SUFFIXES, 0.25)}"

    def sample_names(*families: str) -> str:
        names = (
            rng.choice(rng.choice([NAMES, IDENTIFIERS])[family]) for family in families
        )
        versioned = [
            maybe_choose(["the ", "the ", "a "], 0.55)
            + name
            + maybe_choose(VERSIONS, 0.35)
            for name in names
        ]
        return (
            rng.choice(CONJUNCTIONS).join(versioned)
            or f"the {rng.choice(UNLISTED_NAMES)}"
        )

    def mask_words(template: str) -> str:
        """Randomly replace words with the out-of-vocabulary token to simulate unseen phrasings."""
        return " ".join(
            "x" if _is_replaceable(word) and rng.random() < 0.2 else word
            for word in template.split()
        )

    for template_set in (GRANTS, MENTIONS, DENIALS):
        for index, template in enumerate(template_set, 1):
            for _ in range(_NUM_TEMPLATE_FILLS):
                families, held_out = (
                    rng.sample(sorted(NAMES), rng.choices(range(3), [1, 15, 4])[0]),
                    index % 5 == 0,
                )
                sentence = (template if held_out else mask_words(template)).format(
                    sample_names(*families), work=rng.choice(SUBJECTS)
                )
                yield Example(
                    add_context(sentence),
                    template_set is GRANTS,
                    families if template_set is GRANTS else [],
                    held_out,
                )
    for _ in range(_NUM_TEMPLATE_FILLS):
        yield from (
            Example(add_context(text), True, [family], False)
            for family in NOTICES
            for text in NOTICES[family]
        )
        yield from (Example(text, False, [], False) for text in _NOISE)
    for (template, is_notice), family, _ in product(
        _MINIMAL_TEMPLATES.items(), NAMES, range(_NUM_VARIANTS)
    ):
        yield Example(
            add_context(template.format(sample_names(family))),
            is_notice,
            [family] if is_notice else [],
            False,
        )
    for _ in range(_NUM_VARIANTS):
        yield from (
            Example(add_context(text), False, [], n % 5 == 0)
            for n, text in enumerate(HARD_NEGATIVES, 1)
        )
    # Related families have largely overlapping names, so also generate each family alone and in every pair.
    for first, second in product(NAMES, repeat=2):
        related = any({first, second} <= group for group in _RELATED_FAMILIES)
        families, count = (
            ([first], 20) if first == second else ([first, second], 8 if related else 1)
        )
        for _ in range(count):
            yield Example(
                rng.choice(_SHORT_GRANTS).format(sample_names(*families)),
                True,
                families,
                False,
            )
    # A standalone full name is the heading of a licence text, so label it as a notice.
    for family, names in NAMES.items():
        for suffix in (
            "",
            f" ({IDENTIFIERS[family][0]})",
            ", Version 2.0",
            " Copyright (c) 2020",
        ):
            yield from (Example(name + suffix, True, [family], False) for name in names)


def _is_replaceable(word: str) -> bool:
    return word.isalpha() and word.lower() not in _PROTECTED_WORDS
