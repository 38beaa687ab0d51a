"""Licence notices by SPDX identifier, as authors put them into their works."""

from __future__ import annotations

NOTICES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License 2.0.",
        "Licensed under the Apache 2.0 License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the "
        "NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF "
        'licenses this file to You under the Apache License, Version 2.0 (the "License")',
    ],
    "Apache-1.1": ["Licensed under the Apache Software License, Version 1.1."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "MPL-1.1": [
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.mozilla.org/MPL/",
        "Licensed under the Mozilla Public License, version 1.1.",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of "
        "its contributors may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
        'CONTRIBUTORS "AS IS"',
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        'hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES',
    ],
    "Zlib": [
        "Licensed under the zlib License.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions:",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "Licensed under the Eclipse Public License, version 2.0.",
    ],
    "EPL-1.0": [
        "All rights reserved. This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License v1.0 which accompanies this distribution, and is available at "
        "http://www.eclipse.org/legal/epl-v10.html",
        "Licensed under the Eclipse Public License, version 1.0.",
    ],
    "EUPL-1.2": ["Licensed under the European Union Public Licence, version 1.2.", "Licensed under the EUPL, version 1.2."],
    "Artistic-2.0": ["Licensed under the Artistic License 2.0."],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    "GFDL-1.3-or-later": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation",
    ],
    "GFDL-1.2-or-later": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.2 or any later version published by the Free Software Foundation",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
        "This work is marked with CC0 1.0 Universal.",
    ],
}

# Licences of the GNU project: identifier, name and versions.
_GNU = (("GPL", "GNU General Public License", ("1", "2", "3")),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
        ("LGPL", "GNU Library General Public License", ("2",)),
        ("AGPL", "GNU Affero General Public License", ("3",)))
for _family, _name, _versions in _GNU:
    for _version in _versions:
        _number = _version if "." in _version else f"{_version}.0"
        _id = f"{_family}-{_number}"
        NOTICES[_id] = [
            f"This work is licensed under the {_name}, version {_version}.",
            *(f"Licensed under the {name}{version}." for name in (_name, _family, f"GNU {_family}")
              for version in (f" version {_version}", f" v{_version}", f" v{_number}", f" version {_number}", f" {_number}")),
            f"Licensed under the {_family}v{_version}.",
            f"This program is free software; you can redistribute it and/or modify it under the terms of the {_name} as "
            f"published by the Free Software Foundation; version {_version} of the License.",
            f"This program is free software; you can redistribute it and/or modify it under the terms of the {_name} "
            f"version {_version} as published by the Free Software Foundation.",
        ]
        NOTICES[f"{_id}-or-later"] = [
            f"This program is free software; you can redistribute it and/or modify it under the terms of the {_name} as "
            f"published by the Free Software Foundation; either version {_version} of the License, or (at your option) "
            "any later version.",
            f"This work is licensed under the {_name}, version {_version} or later.",
            f"Licensed under the {_name}, version {_version} or any later version.",
            f"Licensed under the {_family} version {_version} or later.",
        ]

# Creative Commons licences: identifier, name, and the addition to the name by version.
_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_EDITIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
for _terms, _name in _COMMONS:
    for _version, _edition in _EDITIONS.items():
        NOTICES[f"CC-{_terms}-{_version}"] = [
            f"Licensed under CC {_terms} {_version}.",
            f"This work is licensed under the Creative Commons {_name} {_version} {_edition} License.",
            f"This work is licensed under a Creative Commons {_name} {_version} {_edition} License.",
            f"Licensed under the Creative Commons {_name} {_version} License.",
            f"Licensed under Creative Commons {_name} {_version}.",
        ]

for _id, _notices in NOTICES.items():
    _notices.append(f"SPDX-License-Identifier: {_id}")
