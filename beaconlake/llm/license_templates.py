"""Templates for common license notices, by SPDX identifier."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "non_commercial", "reserved")


@dataclass(frozen=True)
class Template:
    """One variant of a license notice. Braces mark required keywords that distinguish it from similar notices."""

    license: str
    category: str
    wording: str


# Each license's category, followed by the names used for it in short notices.
_LICENSES = {
    "CC0-1.0": ("public_domain", "{CC0} 1.0"),
    "Unlicense": ("public_domain", "the {Unlicense}"),
    "MIT": ("permissive", "the {MIT} License"),
    "ISC": ("permissive", "the {ISC} License"),
    "BSD-2-Clause": ("permissive", "the {BSD 2}-Clause License"),
    "BSD-3-Clause": ("permissive", "the {BSD 3}-Clause License"),
    "Apache-2.0": ("permissive", "the {Apache} License, Version {2}.0"),
    "CC-BY-4.0": (
        "permissive",
        "{CC BY 4}.0",
        "a Creative Commons {Attribution 4}.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "{CC BY-SA 4}.0",
        "a Creative Commons Attribution-{ShareAlike 4}.0 International License",
    ),
    "MPL-2.0": ("copyleft", "the {Mozilla} Public License, version {2}.0"),
    "LGPL-3.0": ("copyleft", "the {GNU Lesser} General Public License, version {3}"),
    "GPL-2.0": ("copyleft", "the {GNU} General Public License, version {2}"),
    "GPL-3.0": ("copyleft", "the {GNU} General Public License, version {3}"),
    "AGPL-3.0": ("copyleft", "the {GNU Affero} General Public License, version {3}"),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "{CC BY-NC 4}.0",
        "a Creative Commons Attribution-{NonCommercial 4}.0 International License",
    ),
    "CC-BY-NC-SA-4.0": ("non_commercial", "{CC BY-NC-SA 4}.0"),
    "CC-BY-NC-ND-4.0": ("non_commercial", "{CC BY-NC-ND 4}.0"),
    "CC-BY-ND-4.0": ("reserved", "{CC BY-ND 4}.0"),
}

# The opening paragraphs of the licenses' standard texts or file headers.
_STANDARD_TEXTS = {
    "Unlicense": "This is free and {unencumbered} software released into the public domain.",
    "MIT": (
        "Permission is {hereby} granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without {restriction}, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without {fee} is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0.",
    **{
        name: (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{{GNU {variant}}} General Public License as published by the Free Software Foundation, either version "
            f"{{{version}}} of the License, or (at your option) any later version."
        )
        for name, variant, version in (
            ("GPL-2.0", "", 2),
            ("GPL-3.0", "", 3),
            ("LGPL-3.0", "Lesser", 3),
            ("AGPL-3.0", "Affero", 3),
        )
    },
}

TEMPLATES = (
    Template("All-Rights-Reserved", "reserved", "{All rights reserved}."),
    *(
        Template(name, _LICENSES[name][0], wording)
        for name, wording in _STANDARD_TEXTS.items()
    ),
    *(
        Template(name, category, f"{prefix} under {title}.")
        for name, (category, *titles) in _LICENSES.items()
        for title in titles
        for prefix in ("Licensed", "Released")
    ),
)
