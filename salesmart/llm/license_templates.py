"""Text templates for common licenses, paired with their SPDX identifiers where available."""

from importlib.resources import files

# Names used for each license in one-sentence notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "GPL": ["the GNU General Public License"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
}

# Creative Commons license codes mapped to their full names.
_CC_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_LICENSE_NAMES = {
    f"CC-{code}-4.0": [
        f"CC {code} 4.0",
        f"a Creative Commons {name} 4.0 International License",
    ]
    for code, name in _CC_VARIANTS.items()
}

# Opening headings from the full texts of the long licenses.
_HEADINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
}

_NOTICE_PREFIXES = (
    "Licensed under",
    "Licensed under the terms of",
    "This work is licensed under",
)

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Full texts of the long licenses, loaded from one file per license.
FULL_TEXTS = {
    path.name.removesuffix(".txt"): path.read_text(encoding="utf-8")
    for path in sorted((files(__package__) / "license_texts").iterdir(), key=str)
}

# The main clause that distinguishes the AGPL from the GPL, whose terms it otherwise repeats.
_AFFERO_CLAUSE = """
Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network (if
your version supports such interaction) an opportunity to receive the Corresponding Source of your
version by providing access to the Corresponding Source from a network server at no charge, through
some standard or customary means of facilitating copying of software.
"""

TEMPLATES = (
    *(
        (license_id, f"{prefix} {name}.")
        for license_id, names in (_LICENSE_NAMES | _CC_LICENSE_NAMES).items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *_HEADINGS.items(),
    *FULL_TEXTS.items(),
    ("AGPL-3.0", FULL_TEXTS["GPL-3.0"] + _AFFERO_CLAUSE),
    ("MIT", _MIT_GRANT),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-3-Clause", _BSD_GRANT + _BSD_THIRD_CLAUSE),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MOZILLA_HEADER),
    ("GPL-1.0", _GNU_HEADER.format(name="General Public License", version="1")),
    ("GPL-2.0", _GNU_HEADER.format(name="General Public License", version="2")),
    ("GPL-3.0", _GNU_HEADER.format(name="General Public License", version="3")),
    (
        "LGPL-2.0",
        _GNU_HEADER.format(name="Library General Public License", version="2"),
    ),
    (
        "LGPL-2.1",
        _GNU_HEADER.format(name="Lesser General Public License", version="2.1"),
    ),
    ("LGPL-3.0", _GNU_HEADER.format(name="Lesser General Public License", version="3")),
    ("AGPL-3.0", _GNU_HEADER.format(name="Affero General Public License", version="3")),
    ("Unlicense", _UNLICENSE),
    ("All-Rights-Reserved", "All rights reserved."),
)
