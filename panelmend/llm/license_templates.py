"""Default templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text or notice with its SPDX identifier. Words in square brackets are required for a match."""

    license: str
    text: str


# One-sentence notices are built by combining each prefix with each license name.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)
_LICENSE_NAMES = {
    "MIT": ["the [MIT] License"],
    "ISC": ["the [ISC] License"],
    "Apache-2.0": ["the [Apache] License, Version [2.0]", "the [Apache 2.0] License"],
    "BSD-2-Clause": ["the [BSD 2]-Clause License", "the [2]-Clause [BSD] License"],
    "BSD-3-Clause": ["the [BSD 3]-Clause License", "the [3]-Clause [BSD] License"],
    "MPL-2.0": ["the [Mozilla] Public License, Version [2.0]"],
    "EPL-2.0": ["the [Eclipse] Public License, Version [2.0]"],
    "GPL-2.0": ["the GNU [General] Public License, version [2]", "the [GPLv2]"],
    "GPL-3.0": ["the GNU [General] Public License, version [3]", "the [GPLv3]"],
    "LGPL-2.1": ["the GNU [Lesser] General Public License, version [2.1]"],
    "LGPL-3.0": ["the GNU [Lesser] General Public License, version [3]"],
    "AGPL-3.0": ["the GNU [Affero] General Public License, version [3]"],
    "GFDL-1.3": ["the GNU Free [Documentation] License, Version [1.3]"],
    "CC0-1.0": ["[CC0] 1.0"],
}

# Creative Commons licenses: abbreviated and full condition names, and the versions in use.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("3.0", "4.0")

# Published texts for short licenses and standard notices for long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse] or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_NOTICE = """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_UNLICENSE = "This is free and [unencumbered] software released into the public domain."
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public
License as published by the Free Software Foundation, either version [{}] of the License, or (at your option) any later
version."""
_GNU_LICENSES = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("[Lesser]", "2.1"),
    "LGPL-3.0": ("[Lesser]", "3"),
    "AGPL-3.0": ("[Affero]", "3"),
}

_CC_LICENSE_NAMES = {
    f"CC-{short_name}-{version}": [
        f"[CC {short_name} {version}]",
        f"a Creative Commons [{full_name} {version}]",
    ]
    for short_name, full_name in _CC_CONDITIONS.items()
    for version in _CC_VERSIONS
}

STANDARD_TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}"),
    Template(
        "BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"
    ),
    Template("Apache-2.0", _APACHE_NOTICE),
    Template("Unlicense", _UNLICENSE),
    Template("LicenseRef-All-Rights-Reserved", "[All rights reserved]"),
    *(
        Template(spdx_id, _GNU_NOTICE.format(*format_args))
        for spdx_id, format_args in _GNU_LICENSES.items()
    ),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: [{spdx_id}]")
        for spdx_id in _LICENSE_NAMES | _CC_LICENSE_NAMES
    ),
    *(
        Template(spdx_id, f"{prefix} {name}")
        for spdx_id, names in (_LICENSE_NAMES | _CC_LICENSE_NAMES).items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)
