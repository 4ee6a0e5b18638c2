"""Text templates for license detection, labelled with SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The text of a license notice or grant. A license may have multiple templates."""

    license: str
    text: str


# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL 2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL 3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL 3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL 3.0"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
}

# The Creative Commons licenses are the Cartesian product of these terms and versions.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}
_CREATIVE_COMMONS_NAMES = {
    f"CC-{terms}-{version}": [
        f"CC {terms} {version}",
        f"Creative Commons {full_name} {version} {scope} License",
    ]
    for terms, full_name in _CREATIVE_COMMONS_TERMS.items()
    for version, scope in _CREATIVE_COMMONS_VERSIONS.items()
}

# Standard text of the short licenses, and the standard headers of the long ones.
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
_MIT_CONDITIONS = """
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
_ZLIB_GRANT = """
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
"""
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)
_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License,
or (at your option) any later version.
"""

TEMPLATES = (
    *(
        LicenseTemplate(identifier, f"Licensed under the {name}.")
        for identifier, names in (_LICENSE_NAMES | _CREATIVE_COMMONS_NAMES).items()
        for name in names
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MIT", _MIT_GRANT + _MIT_CONDITIONS),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("Zlib", _ZLIB_GRANT),
    LicenseTemplate("Unlicense", _UNLICENSE_GRANT),
    LicenseTemplate("BSD-2-Clause", _BSD_CLAUSES),
    LicenseTemplate("BSD-2-Clause", _BSD_CLAUSES + _BSD_DISCLAIMER),
    LicenseTemplate("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    LicenseTemplate("BSD-3-Clause", _BSD_CLAUSES + _BSD_THIRD_CLAUSE),
    LicenseTemplate("BSD-3-Clause", _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
    LicenseTemplate("GPL-2.0", _GNU_HEADER.format("General", "2")),
    LicenseTemplate("GPL-3.0", _GNU_HEADER.format("General", "3")),
    LicenseTemplate("LGPL-2.1", _GNU_HEADER.format("Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0", _GNU_HEADER.format("Lesser General", "3")),
    LicenseTemplate("AGPL-3.0", _GNU_HEADER.format("Affero General", "3")),
)
