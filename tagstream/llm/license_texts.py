"""Training texts for the licence family classifier: public licence notices and common phrases."""

NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software.",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements. The ASF licenses this file to you under the Apache License, Version 2.0.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
        "Use of this source code is governed by a BSD-style license that can be found in the"
        " LICENSE file.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this"
        " program.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation;"
        " either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this"
        " program.",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation,"
        " either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this"
        " program.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or"
        " neighboring rights to this work.",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form or by any means"
        " without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and"
        " confidential.",
    ],
}

# Common licence names for each family, and the sentence templates they are inserted into.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache": ["the Apache License, Version 2.0", "the Apache 2.0 license"],
    "BSD": ["the BSD 3-Clause License", "the BSD License"],
    "ISC": ["the ISC License"],
    "GPL": ["the GNU General Public License, version 3", "the GNU GPL"],
    "LGPL": ["the GNU Lesser General Public License, version 3", "the GNU LGPL"],
    "AGPL": ["the GNU Affero General Public License, version 3", "the GNU AGPL"],
    "MPL": ["the Mozilla Public License, version 2.0"],
    "CC-BY": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "public-domain": ["CC0 1.0 Universal"],
}
PHRASES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Text is available under {}.",
]

SPDX_IDENTIFIERS = {
    "MIT": ["MIT"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "ISC": ["ISC"],
    "GPL": ["GPL-2.0-only", "GPL-3.0-or-later"],
    "LGPL": ["LGPL-2.1-only", "LGPL-3.0-or-later"],
    "AGPL": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "MPL": ["MPL-2.0"],
    "CC-BY": ["CC-BY-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"],
    "CC-BY-ND": ["CC-BY-ND-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}

# Synthetic hard negatives: sentences that resemble a notice but declare none of the licences above.
LOOKALIKES = [
    "She studied at MIT and got her driving license that year.",
    "The Apache helicopter is built under license in a second version.",
    "The gnu is an antelope that the general public rarely sees.",
    "All seats are reserved, and all passengers have the same rights.",
    "The prisoner was released under the terms of the agreement.",
    "This work is part of a creative project for the House of Commons.",
    "Permission is granted to park here free of charge.",
    "You should have received a copy of the program along with this letter.",
    "The software is distributed in source and binary forms.",
    "The domain is open to the public under the following conditions.",
    "SPDX-License-Identifier: LicenseRef-Other",
    *(
        phrase.format(name)
        for phrase in PHRASES
        for name in (
            "the Example Public License, version 2.0",
            "a separate license",
            "state law",
        )
    ),
]


def get_templates() -> list[tuple[str, str]]:
    """Return all licence templates as ``(family, text)`` pairs."""
    return [
        *((family, text) for family in NOTICES for text in NOTICES[family]),
        *(
            (family, phrase.format(name))
            for family in NAMES
            for name in NAMES[family]
            for phrase in PHRASES
        ),
        *(
            (family, f"SPDX-License-Identifier: {identifier}")
            for family in SPDX_IDENTIFIERS
            for identifier in SPDX_IDENTIFIERS[family]
        ),
    ]
