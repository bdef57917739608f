"""Default templates for the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice or license text (`wording`) and the SPDX identifier it indicates (`license`)."""

    license: str
    wording: str


# License names as they appear in short notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {kind}General Public License as published by the Free Software Foundation, either "
    "version {version} of the License, or (at your option) any later version."
)
_MIT_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
    "to whom the Software is furnished to do so"
)
_ISC_PERMISSION = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted"
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)

# Grant clauses and standard headers of public licenses, as officially published.
_GRANTS = {
    "MIT": (
        f"{_MIT_PERMISSION}, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the "
        "Software."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License."
    ),
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": (
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "ISC": (
        f"{_ISC_PERMISSION}, provided that the above copyright notice and this permission notice "
        "appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "GPL-2.0": _GNU_HEADER.format(kind="", version=2),
    "GPL-3.0": _GNU_HEADER.format(kind="", version=3),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser ", version=3),
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero ", version=3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Warranty disclaimers at the end of the short public licenses.
_MIT_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
    "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE "
    "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT "
    "OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
    "OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO '
    "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO "
    "EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
    "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
    "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
    "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, "
    "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Restricted variants insert extra terms between the grant and the disclaimer, so only a full-text
# template can detect them as added words.
FULL_TEXTS = {
    "MIT": f"{_GRANTS['MIT']}\n\n{_MIT_DISCLAIMER}",
    "MIT-0": f"{_MIT_PERMISSION}.\n\n{_MIT_DISCLAIMER}",
    "BSD-2-Clause": f"{_GRANTS['BSD-2-Clause']}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_GRANTS['BSD-3-Clause']}\n\n{_BSD_DISCLAIMER}",
    "ISC": f"{_GRANTS['ISC']}\n\n{_ISC_DISCLAIMER}",
    "0BSD": f"{_ISC_PERMISSION}.\n\n{_ISC_DISCLAIMER}",
}

TEMPLATES = (
    *(LicenseTemplate(license, wording) for license, wording in _GRANTS.items()),
    *(
        LicenseTemplate(license, f"SPDX-License-Identifier: {license}")
        for license in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(license, f"{verb} under {name}.")
        for license, names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released")
    ),
    *(LicenseTemplate(license, wording) for license, wording in FULL_TEXTS.items()),
)

# Every template contains at least one of these keywords, so texts without any can be skipped.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "permission",
    "redistribut",
    "reserved",
    "released",
    "distributed",
)

# Words that change what a notice permits when they are added, removed or replaced.
NEGATIONS = frozenset({"not", "no", "never", "non", "neither", "nor"})
DECISIVE_WORDS = NEGATIONS | {
    "only",
    "except",
    "commercial",
    "noncommercial",
    "sharealike",
    "noderivatives",
    "lesser",
    "affero",
    "mozilla",
}
