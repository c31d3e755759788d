"""Training data for the licence classifier."""

# Well-known licence excerpts and notices by family, used as both training examples and templates.
TEMPLATES = {
    "AGPL": (
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation",
        "Licensed under the GNU Affero General Public License",
        "Released under the AGPL license",
        "SPDX-License-Identifier: AGPL",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS',
        "Released under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD license",
        "SPDX-License-Identifier: BSD",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License",
        "Licensed under CC BY-ND 4.0",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",
        "Licensed under the Eclipse Public License",
        "SPDX-License-Identifier: EPL",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program",
        "Licensed under the GNU General Public License, version 2 or later",
        "Released under the GPL license",
        "SPDX-License-Identifier: GPL",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License",
        "Released under the LGPL license",
        "SPDX-License-Identifier: LGPL",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
        "Licensed under the MIT License",
        "Released under the MIT license",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/",
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form "
        "without the prior written permission of the publisher",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work",
        "This work is dedicated to the public domain",
        "CC0 1.0 Universal Public Domain Dedication",
    ),
}

# Negative examples that use licence vocabulary but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "You need a driving license to rent a car",
    "The bar is licensed to sell wine under state law",
    "Licensed nurses work under the supervision of a doctor",
    "The license plate was found under the bridge",
    "Researchers at MIT released a new study on sleep",
    "The MIT campus is open to the general public",
    "The Apache helicopter landed under heavy fire",
    "Restart the Apache web server after installing version 2",
    "The gnu is a large antelope that lives in herds",
    "Compile the source code of the program with the GNU compiler",
    "The general was released under the terms of a public amnesty",
    "All tables are reserved for tonight",
    "Human rights belong to all people without restriction",
    "The House of Commons passed a law on the creative industries",
    "Please cc the office in Raleigh, NC by Friday",
    "The attribution of this work to an international artist is disputed",
    "The eclipse was visible from the public park",
    "Mozilla published a new version of its browser software",
    "Permission to land was granted to the pilot",
    "Entry to the library is free of charge for any person under twelve",
    "You should have received a copy of the invoice along with this letter",
    "The domain name was released to the public last year",
    "Copy the documentation files to the distributed file system",
    "The foundation obtained a list of conditions from the publisher",
    "Smoking is strictly prohibited in any part of this building",
    "The author wrote a book about copyright law and software licenses",
    "The BSD kernel and its source files build without modification",
)

# Terms that distinguish related licence families, such as LGPL from GPL.
QUALIFIERS = (
    "affero",
    "lesser",
    "nc",
    "nd",
    "sa",
    "noncommercial",
    "noderivatives",
    "sharealike",
)

# Words too common to indicate a licence on their own.
STOP_WORDS = (
    "a about after all an and any are as at be by can for from has have if in into is it its may "
    "must no not of on one or should that the this to under was with you"
).split()
