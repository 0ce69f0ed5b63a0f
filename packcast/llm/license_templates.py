"""Text templates of common licences, for matching against passages extracted from files."""

# A notice that grants no rights. It often precedes an actual licence, which takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Abbreviation and full name of each Creative Commons variant.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# SPDX identifiers mapped to the licence names used in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "BUSL-1.1": ("Business Source License 1.1",),
    **{
        f"CC-{terms}-{version}": (
            f"CC {terms} {version}",
            f"Creative Commons {title} {version}",
        )
        for terms, title in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "EPL-1.0": ("Eclipse Public License 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GPL-1.0": ("GNU General Public License version 1",),
    "GPL-2.0": ("GNU General Public License version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License 2.0",),
    "SSPL-1.0": ("Server Side Public License version 1",),
    "Unlicense": ("Unlicense",),
}

# Phrases that commonly precede the licence name in a notice.
_NOTICE_PREFIXES = (
    "Licensed under the",
    "Released under the",
    "This work is licensed under the",
)

# The standard GNU notice, and the title and version to substitute for each GNU licence.
_GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU {title} as published by the Free Software Foundation, either version {version} of"
    " the License, or (at your option) any later version. This {work} is distributed in the hope"
    " that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {title} for more details."
)
_GNU_TITLES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}

# The two clauses and the disclaimer that the BSD licences share.
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR"
    " IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY"
    " AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)

# The standard header or grant clause of each remaining licence that has one.
_LICENSE_TEXTS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License. You may obtain a copy of the License at. Unless"
        " required by applicable law or agreed to in writing, software distributed under the"
        " License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,"
        " either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License."
    ),
    "BSD-2-Clause": f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": (
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors"
        " may be used to endorse or promote products derived from this software without specific"
        f" prior written permission. {_BSD_DISCLAIMER}"
    ),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a"
        " copy of the software and accompanying documentation covered by this license (the"
        " Software) to use, reproduce, display, distribute, execute, and transmit the Software, and"
        " to prepare derivative works of the Software, and to permit third-parties to whom the"
        " Software is furnished to do so, all subject to the following:"
    ),
    "CC0-1.0": (
        "To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer"
        " hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and"
        " surrenders all of Affirmer's Copyright and Related Rights and associated claims and"
        " causes of action, whether now known or unknown (including existing as well as future"
        " claims and causes of action), in the Work"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software, either in source"
        " code form or as a compiled binary, for any purpose, commercial or non-commercial, and by"
        " any means."
    ),
    ALL_RIGHTS_RESERVED: "Copyright. All rights reserved.",
}

TEMPLATES = (
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES),
    *(
        (spdx_id, f"Licensed under {names[0]}")
        for spdx_id, names in _LICENSE_NAMES.items()
        if spdx_id[:3] == "CC-"
    ),
    *(
        (spdx_id, f"{prefix} {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        (spdx_id, _GNU_NOTICE.format(work=work, title=title, version=version))
        for spdx_id, (title, version) in _GNU_TITLES.items()
        for work in ("program", "library")
    ),
    *_LICENSE_TEXTS.items(),
)
