"""Reference texts for the license scanner. Matching ignores case and punctuation."""

from itertools import product
from typing import NamedTuple

# License family names, keyed by label. These require an exact match.
FAMILY_NAMES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

# Individual license names and other short statements. These also require an exact match.
STATEMENTS = {
    "agpl": "GNU Affero General Public License",
    "all-rights-reserved": "All rights reserved",
    "apache-2.0": "Apache License, Version 2.0",
    "cc-by-nc": "CC BY-NC",
    "cc-by-nd": "CC BY-ND",
    "cc-by-sa": "CC BY-SA",
    "cc0-1.0": "CC0 1.0 Universal",
    "gpl-2.0": "GNU General Public License, version 2",
    "gpl-3.0": "GNU General Public License, version 3",
    "lgpl": "GNU Lesser General Public License",
    "mpl": "Mozilla Public License",
}

# Creative Commons license versions and the spelling variants of their conditions.
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CC_USES = {"": "", "NonCommercial": "-nc", "Non-Commercial": "-nc"}
_CC_DERIVATIVE_TERMS = {
    "": "",
    "ShareAlike": "-sa",
    "Share Alike": "-sa",
    "NoDerivatives": "-nd",
    "NoDerivs": "-nd",
    "No Derivative Works": "-nd",
}

# (label, full name) pairs. The version follows the last condition, so no name is a prefix of another.
CREATIVE_COMMONS_NAMES = [
    (
        f"cc-by{_CC_USES[use]}{_CC_DERIVATIVE_TERMS[derivative]}-{version}",
        f"Creative Commons Attribution {use} {derivative} {version}",
    )
    for use, derivative, version in product(
        _CC_USES, _CC_DERIVATIVE_TERMS, _CC_VERSIONS
    )
]


class Notice(NamedTuple):
    """A license's grant text, fuzzy-matched except for two phrases that must match exactly.

    A passage missing the ``name`` does not match. A passage missing the ``version`` is labelled as the ``family``.
    """

    text: str
    name: str = ""
    version: str = ""
    family: str = ""


_GNU_NOTICE = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
    other materials provided with the distribution."""


def _gnu_notice(family: str, work: str, name: str, version: str) -> Notice:
    text = _GNU_NOTICE.format(work=work, name=name, version=version)
    return Notice(text, f"GNU {name}", f"version {version} of", family)


def _creative_commons_notice(terms: str) -> Notice:
    text = f"This work is licensed under a Creative Commons {terms} 4.0 International License."
    return Notice(text, "Creative Commons Attribution", f"{terms} 4.0", "cc")


# Standard license notices, keyed by lowercase SPDX identifier.
NOTICES = {
    "agpl-3.0": _gnu_notice("agpl", "program", "Affero General Public License", "3"),
    "apache-2.0": Notice(
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        name="the Apache License",
        version="Version 2.0",
        family="apache",
    ),
    "bsd-2-clause": Notice(_BSD_CONDITIONS),
    "bsd-3-clause": Notice(
        f"""{_BSD_CONDITIONS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission."""
    ),
    "cc-by-4.0": _creative_commons_notice("Attribution"),
    "cc-by-nc-4.0": _creative_commons_notice("Attribution-NonCommercial"),
    "cc-by-nc-nd-4.0": _creative_commons_notice(
        "Attribution-NonCommercial-NoDerivatives"
    ),
    "cc-by-nc-sa-4.0": _creative_commons_notice("Attribution-NonCommercial-ShareAlike"),
    "cc-by-nd-4.0": _creative_commons_notice("Attribution-NoDerivatives"),
    "cc-by-sa-4.0": _creative_commons_notice("Attribution-ShareAlike"),
    "gpl-2.0": _gnu_notice("gpl", "program", "General Public License", "2"),
    "gpl-3.0": _gnu_notice("gpl", "program", "General Public License", "3"),
    "isc": Notice(
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
    ),
    "lgpl-2.1": _gnu_notice("lgpl", "library", "Lesser General Public License", "2.1"),
    "lgpl-3.0": _gnu_notice("lgpl", "library", "Lesser General Public License", "3"),
    "mit": Notice(
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:"""
    ),
    "mpl-2.0": Notice(
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
        name="Mozilla Public License",
        version="v. 2.0",
        family="mpl",
    ),
    "unlicense": Notice(
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means."""
    ),
}
